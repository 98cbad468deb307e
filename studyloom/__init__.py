"""Cleaning, integration and reporting for learning-programme and advertising data, on Spark."""

__version__ = "0.1.0"
