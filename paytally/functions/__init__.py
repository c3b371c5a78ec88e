"""Column expressions that use only Spark built-in functions, so all data stays in the JVM."""
