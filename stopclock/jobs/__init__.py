"""Batch jobs. Each reads its tables, validates them, writes its results to a folder and reports on the run."""
