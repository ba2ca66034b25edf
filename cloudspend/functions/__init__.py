"""Column expressions and small DataFrame helpers. All of them run inside the JVM."""
