"""Indicators, risk metrics and co-movement, all computed from each minute's final bar."""
