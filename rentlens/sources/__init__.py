"""Readers and writers for landed files, workbooks, feeds, extracts and stored tables."""
