"""Readers and writers: observation tables, CSV export files and message topics."""
