"""Training, tuning and applying the delivery-time models."""
