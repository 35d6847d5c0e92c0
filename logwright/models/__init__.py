"""Statistical and machine learning models fitted to log data."""
