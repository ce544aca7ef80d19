"""Operators that prepare training text for language models: cleaning, deduplication, filtering, packing."""
