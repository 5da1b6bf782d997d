"""Lazy ``DataFrame -> DataFrame`` operators of the purchase-prediction jobs."""
