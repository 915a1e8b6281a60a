"""Readers of raw line tables and files, their parsers, and writers."""
