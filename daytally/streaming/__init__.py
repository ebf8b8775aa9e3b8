"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes streaming DataFrames and returns its running queries. Checkpoints are stored in the
warehouse alongside their tables, and every write is idempotent: a restarted job resumes where it
stopped, without losing or duplicating rows.

A streaming summary covers only the lines that its stream has processed, so it refuses to
overwrite a batch job's output. To migrate a table from batch to streaming, replay its full
history into the stream and start the job with ``take_over``.
"""
