"""Credit-risk features, models and reports as Spark jobs."""

__version__ = "0.1.0"
