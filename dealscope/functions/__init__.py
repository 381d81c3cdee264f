"""Reusable column expressions.

These functions take and return Spark SQL expression strings for use in ``selectExpr``, ``where`` and
``F.expr``. A whole expression is sent to the JVM in one call, whereas each ``Column`` operator needs
several. This saves seconds of planning time on the wide warehouse models.
"""
