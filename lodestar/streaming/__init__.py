"""Structured Streaming jobs for tables that arrive as feeds."""
