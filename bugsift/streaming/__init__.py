"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and an output directory, and resumes from the
checkpoint stored there. Each ``stream_*`` function runs a backfill: it replays the stored input tables
through the same streaming query and returns the resulting table.
"""
