"""Data quality checks, the check suite, the quality gate, coverage audits and report history."""
