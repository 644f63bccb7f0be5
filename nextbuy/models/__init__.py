"""Model training, persistence, scoring and explanation."""
