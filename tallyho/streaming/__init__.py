"""Structured Streaming forms of the jobs.

Every stateful or windowed stream keeps its progress in a checkpoint folder, and every
``foreachBatch`` output is written under ``batch_id=<n>`` with overwrite, so a batch that
is replayed after a failure replaces its own output instead of duplicating it.
"""
