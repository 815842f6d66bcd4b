"""Skew-tolerant DataFrame transformations that do not require all rows of a key to fit in one task."""
