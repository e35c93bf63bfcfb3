"""Cleaning, splitting and encoding completed orders for the models."""
