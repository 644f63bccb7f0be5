"""Feature engineering jobs: tokenization, dictionaries, encoding and diagnostics."""
