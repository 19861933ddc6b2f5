"""Spark SQL expression builders for ``selectExpr``, ``where`` and ``F.expr``.

Each takes column names or expressions as strings and returns a SQL string, which
needs one JVM call where a chain of ``Column`` objects needs dozens.
Use ``columns.literal`` to embed values that come from data or from a caller.
"""
