"""Structured Streaming jobs that incrementally update scores and monitoring tables.

Each call processes the files that have arrived since the previous call and then returns, so a scheduler
controls data freshness and no cluster has to idle between uploads. Checkpoints are stored in the
job's output directory, so restarting after a failure neither loses nor duplicates rows.

No watermarks are used: late rows are always processed, and redelivered rows are counted only once.
"""
