"""Readers and writers: stored tables, landed feed responses, CSV exports."""
