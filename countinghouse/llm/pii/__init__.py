"""PII detection and redaction. Text is processed with built-in Spark functions only."""
