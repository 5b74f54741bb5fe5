"""Readers and writers: delimited text, key-value text, staged and warehouse tables."""
