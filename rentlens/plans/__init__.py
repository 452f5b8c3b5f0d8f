"""Batch jobs and analyses composed from the sources, operators and functions packages."""
