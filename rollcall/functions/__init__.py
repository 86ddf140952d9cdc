"""Scalar expression builders.

They take and return Spark SQL strings, so they can be composed and passed to ``selectExpr``, ``where``,
``F.expr`` or ``spark.sql``. All of the resulting expressions are evaluated in the JVM.
"""
