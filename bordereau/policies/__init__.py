"""Policy history and current state: the effective date range of each version, and which policies are active."""
