"""General-purpose DataFrame operators with no single built-in equivalent in Spark."""
