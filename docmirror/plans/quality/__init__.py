"""Data quality audits of the inputs, and reconciliation and repair of the target collection."""
