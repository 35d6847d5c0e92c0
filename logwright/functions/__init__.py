"""Column expressions. All are Spark built-ins, so rows never leave the JVM."""
