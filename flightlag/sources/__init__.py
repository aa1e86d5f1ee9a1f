"""Readers for the flight tables and CSV extracts."""
