"""Scalar functions built from native Spark column expressions, which run entirely in the JVM."""
