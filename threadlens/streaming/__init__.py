"""Structured Streaming jobs that incrementally update result tables.

Rows can arrive years late, so no job uses a watermark. Results are independent of batch boundaries,
arrival order and restarts.
"""
