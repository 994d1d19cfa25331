"""Structured Streaming versions of the ledger jobs: validation, status, labels, lateness, scoring."""
