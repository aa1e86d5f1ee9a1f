"""Analyses implemented as DataFrame transformations.

``lookups``, ``windows``, ``ranking``, ``copies`` and ``linear_systems`` are domain-agnostic.
They handle large and skewed data, so that the other modules can focus on business logic.
"""
