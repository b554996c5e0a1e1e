"""Streaming jobs that consume the change feeds.

Each call processes all available data and returns. A later call with the same ``target``
resumes from the checkpoint without data loss or duplicates.
"""
