"""Feed processing and data quality audits for vendor quotes, tick messages and minute bars."""
