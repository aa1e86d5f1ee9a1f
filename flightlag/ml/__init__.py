"""Predict long departure delays from features available before departure, using ``pyspark.ml``."""
