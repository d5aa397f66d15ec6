"""Data tests, cross-fact checks, referential integrity checks and row quarantine."""
