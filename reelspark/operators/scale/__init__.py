"""Skew-resistant operators that keep tasks balanced when a single key holds a large share of the rows."""
