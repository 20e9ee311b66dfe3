"""Premium, commission, fee and loss measures by reporting period."""
