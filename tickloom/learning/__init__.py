"""Models trained on Spark. Each model is persisted to a path and loaded from it for scoring."""
