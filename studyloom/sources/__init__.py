"""Readers for raw tables and input files, and writers for publishing output tables."""
