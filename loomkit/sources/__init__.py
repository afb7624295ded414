"""Readers and writers: tables in a folder, text files, CSV, Parquet and WARC archives."""
