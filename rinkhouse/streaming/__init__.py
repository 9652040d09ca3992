"""Structured Streaming jobs that keep ledger, payload and standings state current."""
