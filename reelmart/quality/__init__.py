"""Data tests, audits and monitors."""
