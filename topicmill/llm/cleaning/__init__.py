"""Benchmark decontamination and PII redaction, implemented entirely in Spark SQL."""
