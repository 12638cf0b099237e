"""Batch jobs that read, write and verify datasets and return a report."""
