"""Scalar functions that take and return Spark SQL expression strings.

Use them in `selectExpr`, `where` or `expr`. A contract expands to hundreds of expression nodes; SQL strings
reach the JVM in one call, whereas `Column` objects would need several Py4J calls per node.
"""
