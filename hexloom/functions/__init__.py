"""Spark SQL expression builders for hex quantities, wide integers and ABI payloads.

Each builder takes a SQL string (usually a column name) and returns a SQL string for ``selectExpr``,
``where`` or ``functions.expr``. They use only built-in functions, so evaluation stays in the JVM.
"""
