"""Preparation of text corpora: cleaning, deduplication, tokens, packing, chat data."""
