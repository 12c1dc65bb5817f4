"""Composed jobs: statement ingest and the incremental ledger load."""
