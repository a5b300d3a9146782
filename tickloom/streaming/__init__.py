"""Structured Streaming jobs. Each consumer resumes from its checkpoint and is safe to replay."""
