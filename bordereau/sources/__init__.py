"""Data sources and sinks: input tables, landing files, stored tables, views and scratch directories."""
