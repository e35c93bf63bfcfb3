"""Train, save and apply delivery time prediction models."""
