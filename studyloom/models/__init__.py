"""Forecasting, prediction, recommendation and segmentation models.

Every model is fitted from sums and counts, so training takes a few aggregations over all rows and
the result does not depend on partitioning.
"""
