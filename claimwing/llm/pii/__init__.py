"""Format-preserving pseudonymization of PII. See `pseudonyms` for the DataFrame operator."""
