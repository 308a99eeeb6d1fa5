"""Runnable jobs: each function takes ``(spark, source_dir)`` where ``source_dir`` holds the
input tables as ``<name>.parquet``, and returns the result DataFrame.

``python -m tallyho.jobs NAME SOURCE_DIR OUTPUT_DIR`` runs one job and writes its outputs.
"""
