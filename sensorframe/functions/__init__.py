"""Column expressions for numbers, times and angles. All of them run inside the JVM."""
