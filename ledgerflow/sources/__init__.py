"""Readers and writers: warehouse tables, delimited text lines, ZIP archives,
directory listings, and CSV/JSON exports."""
