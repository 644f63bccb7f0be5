"""PII detection in text: pattern matching with check-digit validation, and a conditional random field for the rest."""
