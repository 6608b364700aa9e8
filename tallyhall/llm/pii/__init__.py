"""PII detection: `candidates` generates spans, `boosting` trains on their `features`, and `detection` selects them."""
