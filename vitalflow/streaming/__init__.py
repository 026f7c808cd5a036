"""Structured Streaming jobs: incremental ingestion, insert-only merges and streaming silver tables.

Every query is checkpointed, so a restart resumes where it stopped: files
already committed are not read again and none is skipped.  ``available_now``
drains what has landed and stops (the scheduled-run mode); otherwise the query
runs on a processing-time interval.
"""
