"""Feature engineering and linear models, solved on the driver from moments aggregated in Spark."""
