"""Readers and writers: source tables, TSV files, JSON documents, landed files."""
