"""Read-only reports on output, rejects, wastage, efficiency and revenue."""
