"""Helpers that build column expressions as Spark SQL strings.

The tables here have hundreds of columns. Composing that many ``Column`` objects takes several JVM
calls per operator and adds seconds to building each plan. SQL strings take one call per column
and produce the same Catalyst expressions.
"""
