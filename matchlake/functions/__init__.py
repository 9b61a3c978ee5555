"""Column expressions. All run in the JVM and return null on malformed text instead of raising."""
