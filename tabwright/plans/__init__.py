"""Query plan utilities for large jobs: reliable checkpoints, size checks and salted joins."""
