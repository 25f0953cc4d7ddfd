"""Spark SQL expression builders.

Builders take and return SQL strings, so the same expression works in ``select``, ``where`` and SQL
function bodies, and is sent to the JVM in a single call. Use ``columns.aliased_columns`` to convert
the strings to columns.
"""
