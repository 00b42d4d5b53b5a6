"""Factory production analytics on Spark: load bookings into a star schema, validate and report."""
