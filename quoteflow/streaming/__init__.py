"""Structured Streaming jobs over landed files.

Each job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder so a restart resumes without loss or repeats, and writes
one output folder per micro-batch (``batch_id=<n>``).  A rerun of a batch
overwrites its own folder, so output is idempotent; readers resolve the
folders into the current table.
"""
