"""Listener preferences, activity patterns and listening behavior."""
