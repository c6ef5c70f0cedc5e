"""Approximate statistics from compact, mergeable sketches, used to size loads and skip lookups."""
