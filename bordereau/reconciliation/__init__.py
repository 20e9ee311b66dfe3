"""Reconciliation of written premium in the policy system against posted premium in billing."""
