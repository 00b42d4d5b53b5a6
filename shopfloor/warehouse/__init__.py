"""The persisted star schema, its derived tables and the steps that load them."""
