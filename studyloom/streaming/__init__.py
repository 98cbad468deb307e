"""Streaming queries that keep warehouse tables up to date between batch loads.

Each function takes streaming DataFrames and a warehouse path, and returns the started query.
Without ``every``, the query processes all available data and stops; with a trigger interval such
as ``"1 minute"``, it keeps running. Results do not depend on arrival order or micro-batch
boundaries, late data is never dropped, and restarts cause no data loss or duplicates.
"""
