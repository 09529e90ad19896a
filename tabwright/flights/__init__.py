"""Flight delay pipeline: on-time report ingestion, model training and request scoring."""
