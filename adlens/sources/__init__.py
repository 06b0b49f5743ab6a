"""Readers for the delivered tables and text files, and the sinks jobs write to."""
