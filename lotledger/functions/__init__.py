"""Column expressions for cleaning and parsing individual values. All run inside the JVM."""
