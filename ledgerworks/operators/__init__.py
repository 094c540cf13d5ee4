"""Reusable distributed building blocks for the ledger jobs."""
