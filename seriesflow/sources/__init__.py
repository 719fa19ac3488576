"""Readers and writers of the landed tables and of published semicolon files."""
