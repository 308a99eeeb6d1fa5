"""Query plans: each function takes input DataFrames and returns the result DataFrame.

Reference SQL constants (``*_SQL``) state the same results in plain SQL over the raw tables;
the test suite runs them in DuckDB and compares.
"""
