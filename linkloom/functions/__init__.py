"""Column expressions. Each takes a column name or a SQL expression and runs in the JVM."""
