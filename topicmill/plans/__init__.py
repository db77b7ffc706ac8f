"""Predefined jobs that run on a directory of input tables.

Each public function takes ``(spark, data_dir)``, applies the library's operators to the tables in
that directory and returns the result as a DataFrame.

Jobs that write use a new, empty warehouse by default. Those with a ``warehouse`` argument also
accept a persistent one; streaming jobs then resume where the previous run stopped, while publishing
jobs send the requests again.
"""
