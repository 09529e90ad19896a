"""Exploratory data analysis for CSV files with an unknown schema."""
