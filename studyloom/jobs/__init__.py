"""Batch jobs that read a source directory and publish atomically to a warehouse.

Each entry point takes ``(spark, source, target)`` and returns the published version. Steps that
take a ``Draft`` can be composed into larger jobs that still publish only once.
"""
