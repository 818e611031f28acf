"""Data quality monitoring for deliveries, files, API responses and observations."""
