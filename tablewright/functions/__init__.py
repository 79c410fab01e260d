"""Column expressions for parsing and comparing scalar values. All of them run inside the JVM."""
