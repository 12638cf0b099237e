"""Readers and writers for XML dumps, Parquet datasets and scratch tables."""
