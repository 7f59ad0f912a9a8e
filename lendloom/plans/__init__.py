"""Batch jobs. Each takes tables or an input folder and publishes its results to a ``Store``."""
