"""Input readers and output directory utilities."""
