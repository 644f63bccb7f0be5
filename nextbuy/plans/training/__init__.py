"""Jobs that fit models."""
