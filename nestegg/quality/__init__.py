"""Data tests for the models, and quality checks for the data and its loads."""
