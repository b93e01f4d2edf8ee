"""Data quality: declarative tests, row quarantine, delivery audits and raw-to-fact reconciliation."""
