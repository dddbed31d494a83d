"""Catalog change processing: current state, version history and point-in-time play counts."""
