"""Readers and writers: stored tables, raw CSV feed files and file listings."""
