"""Readers and writers: tables, topic messages, export files, result store."""
