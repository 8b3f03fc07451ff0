"""Structured Streaming jobs over processor deliveries."""
