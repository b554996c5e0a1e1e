"""Jobs that write to the shop tables, applying their defaults, constraints and soft deletes."""
