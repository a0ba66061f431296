"""Readers and writers: line tables, raw text files, text and Parquet sinks, numbered snapshots."""
