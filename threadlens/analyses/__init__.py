"""Analyses implemented as DataFrame transformations.

Analyses of annotated comments expect the columns added by ``operators.annotations``, so they work
with any source of stance labels or sentiment scores. Analyses of "current" records deduplicate to
the latest fetch of each video or comment; the others count every row.
"""
