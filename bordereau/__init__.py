"""Ingestion, accounting, reconciliation and reporting for property and casualty insurers, on Spark."""
