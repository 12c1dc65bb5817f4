"""Structured Streaming front ends: statement files as they arrive, landed batches as they land."""
