"""Data quality tests that validate each layer, and audits that help diagnose failures."""
