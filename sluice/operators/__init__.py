"""Operators: ``DataFrame -> DataFrame`` functions built from Spark SQL expressions."""
