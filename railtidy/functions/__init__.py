"""Spark SQL expression builders.

Each function takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``.
Jobs apply the same expression to dozens of columns. A SQL string reaches the JVM in one call,
whereas the ``Column`` API needs about ten calls per node of the expression tree.
"""
