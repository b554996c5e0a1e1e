"""Incremental sync: change extraction, writes and failure recovery."""
