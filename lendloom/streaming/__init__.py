"""Structured Streaming jobs. They share logic with the batch jobs to keep results consistent."""
