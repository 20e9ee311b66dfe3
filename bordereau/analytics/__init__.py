"""Portfolio analysis: agencies, retention, the quote funnel, claim development and cancellation risk."""
