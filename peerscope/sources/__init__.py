"""Readers and writers: Parquet tables, text folders per peer, keyed tables."""
