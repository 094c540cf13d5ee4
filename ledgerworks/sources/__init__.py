"""Readers and writers for the stored ledger tables."""
