"""Loading, validating, merging and exporting the source tables."""
