"""Reports over the cleaned tables and the master table.

Each report is a function whose DataFrame parameters are named after the tables it reads, so it can
run on a published warehouse, a source cleaned on the fly or any filtered subset of either.
Values are compared exactly, and placeholders such as ``''`` and ``UNKNOWN`` count as values.
"""
