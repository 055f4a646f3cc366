"""Operators that turn a raw corpus into training data: filtering, deduplication, scoring, mixing and packing."""
