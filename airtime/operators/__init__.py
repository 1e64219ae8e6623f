"""Operators: DataFrame-to-DataFrame steps of the guide jobs."""
