"""Reusable, skew-resistant DataFrame transformations that never require all rows for a key to fit in one task."""
