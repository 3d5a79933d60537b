"""Readers and writers: Parquet tables, tab-separated files, TFRecord shards and saved models."""
