"""Readers and writers for CSV deliveries, landing tables and the fact table."""
