"""Batch jobs and DataFrame-to-DataFrame transformations."""
