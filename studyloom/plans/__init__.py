"""DataFrame transformations that define the cleaned tables and the master table."""
