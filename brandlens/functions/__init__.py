"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the work stays in the JVM and inside whole-stage code generation wherever
Spark supports it.
"""
