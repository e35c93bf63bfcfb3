"""Evaluation, monitoring and calibration of logged predictions."""
