"""Skew-resistant query patterns that keep work distributed when one key dominates the data."""
