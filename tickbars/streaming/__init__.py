"""Structured Streaming jobs of the Bronze, Silver and Gold layers."""
