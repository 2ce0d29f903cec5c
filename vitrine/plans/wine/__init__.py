"""Wine statistics and quality models."""
