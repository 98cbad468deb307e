"""Data-quality audits of the source tables and of the impact of cleaning and joins."""
