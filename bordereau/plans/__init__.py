"""End-to-end pipelines that build the stored finance reports, and the month-end close that orchestrates them."""
