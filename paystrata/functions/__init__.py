"""Column expressions for text, JSON, CSV and time. All of them run inside the JVM."""
