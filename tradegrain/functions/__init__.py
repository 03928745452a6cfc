"""Spark SQL expression builders. Each takes and returns SQL strings, so all evaluation happens in the JVM."""
