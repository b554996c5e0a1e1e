"""Alternative document views of the shop, and jobs that read, migrate or export the collection."""
