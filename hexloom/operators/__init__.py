"""Skew-tolerant DataFrame operators. Each assumes that a single key may account for a large share of all rows."""
