"""Structured Streaming jobs.

Each job reads Parquet files as they arrive in an inbox directory and incrementally updates a table. Tables and
checkpoints are stored in ``output_dir``, so a job restarted with the same directory resumes where it stopped.
Without an inbox, a job replays the matching table from the data directory, which is useful for backfills.
"""
