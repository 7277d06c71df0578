"""Reusable DataFrame transformations for profiling, feature engineering, ordering, sampling and metrics."""
