"""Sync a relational shop database to a document store, with one nested document per customer."""

__version__ = "0.1.0"
