"""Structured Streaming jobs over reading and hotel change streams."""
