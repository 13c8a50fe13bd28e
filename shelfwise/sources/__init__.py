"""Readers and writers: raw JSON lines, Python-literal dumps, keyed text, lookups."""
