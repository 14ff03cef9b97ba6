"""Readers: raw feed tables, delimited files, warehouse tables and SQL text."""
