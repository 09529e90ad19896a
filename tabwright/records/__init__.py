"""Normalisation, auditing, updates and reporting for patient records and the device catalogue."""
