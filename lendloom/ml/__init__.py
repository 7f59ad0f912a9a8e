"""Fitted preprocessing, MLlib models, validation, tuning and explainability."""
