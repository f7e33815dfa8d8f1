"""Data mixing to target weights: `domains` predicts soft domain memberships, and `rates` fits the sampling rates."""
