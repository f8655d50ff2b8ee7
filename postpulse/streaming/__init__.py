"""Structured Streaming jobs. Each can restart without losing or duplicating rows."""
