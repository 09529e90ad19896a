"""Data quality profiling, cleaning and dimensionality reduction for raw hospital admissions."""
