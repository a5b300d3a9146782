"""Batch ETL jobs that can be run from any scheduler or from the command line."""
