"""Row-level expression helpers.

Most return Spark SQL strings for `selectExpr` and `where`. These use whole-stage code generation like any
other expression, and a long expression is sent to the JVM in one Py4J call instead of one call per operator.
"""
