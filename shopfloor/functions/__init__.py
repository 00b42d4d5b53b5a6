"""Column expressions shared across jobs, so that each measure is defined once."""
