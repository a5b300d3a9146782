"""Readers for Parquet tables, Kafka topics, databases and stored JSON files."""
