"""Readers and writers: stored tables, submission documents and the zones."""
