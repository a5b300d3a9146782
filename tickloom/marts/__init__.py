"""The metric table and its downstream models: staging, the daily mart and dashboard tables."""
