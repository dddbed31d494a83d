"""Synthetic catalogs, listener tastes and play logs for demos and load tests."""
