"""Telecom churn: exploratory analysis, feature preparation and linear churn modeling."""
