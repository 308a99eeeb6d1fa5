"""Readers and writers: parquet tables, positional delimited text with rejects, Hadoop
SequenceFiles and partitioned JDBC extracts."""

from tallyho.sources.delimited import load_delimited, parse_delimited, write_rejects
from tallyho.sources.sequence import read_long_text_sequence, write_long_text_sequence
from tallyho.sources.tables import read_table, read_tables

__all__ = ["load_delimited", "parse_delimited", "read_long_text_sequence",
           "read_table", "read_tables", "write_long_text_sequence", "write_rejects"]
