"""Skew-tolerant DataFrame transformations that stay parallel when one key holds most of the rows."""
