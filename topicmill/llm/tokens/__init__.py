"""Counting tokens and packing them into training sequences."""
