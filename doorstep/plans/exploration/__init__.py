"""Data profiling and column association measures for the cleaned orders."""
