"""Batch analyses of the change feeds and the run log."""
