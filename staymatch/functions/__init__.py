"""Scalar expressions built as Spark SQL strings, for use with ``selectExpr`` and ``expr``.

Tables in this project have fifty columns. A SQL string needs one JVM call per column, whereas the
``Column`` API needs several for every operator in an expression.
"""
