"""Data sinks. All write from the executors, raise on failure and are idempotent."""
