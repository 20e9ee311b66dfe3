"""Ingest raw JSON documents from the landing zone into keyed tables."""
