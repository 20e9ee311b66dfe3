"""Operational reports: catastrophe exposure, agencies, cancellations, billing and trucking."""
