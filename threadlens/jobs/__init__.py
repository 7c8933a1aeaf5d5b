"""Batch jobs that write their results: collecting, merging, exporting and reporting."""
