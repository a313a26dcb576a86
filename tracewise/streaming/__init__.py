"""Structured Streaming jobs over traces, the trace feed and the request log.

Sources are folders where producers land Parquet files; each job reads them
with an explicit schema and keeps its progress and state in a checkpoint
folder, so it can stop and restart without loss or repeats.
"""
