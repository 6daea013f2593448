"""Scalar and aggregate expression builders.

Each function takes and returns Spark SQL expression strings. A wide projection therefore needs one
JVM call per column instead of one per operator, and runs no Python code at execution time.
"""
