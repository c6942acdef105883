"""Machine learning models of saver behaviour."""
