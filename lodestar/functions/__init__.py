"""Column expressions: number parsing, vector arithmetic and text, z-scores, SQL registration.

Everything here builds built-in Spark expressions, so it runs in the JVM and inside
whole-stage code generation; there are no Python UDFs.
"""
