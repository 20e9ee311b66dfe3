"""Column expressions for text, dates, money, policy numbers and JSON. All of them run in the JVM."""
