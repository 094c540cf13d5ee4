"""Structured Streaming versions of the stock reports and of the movement loader."""
