"""Scalar SQL expression builders.

Each takes and returns Spark SQL expression strings, so they can be composed and passed to Catalyst in one call.
Use them with ``selectExpr``, ``where``, ``expr`` or the helpers in ``columns``.
"""
