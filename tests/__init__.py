"""Tests for the flightlag library."""
