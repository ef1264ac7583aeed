"""Structured Streaming jobs: live screening and traffic statistics."""
