"""Dashboard, distributions and association tests for the curated readmissions extract."""
