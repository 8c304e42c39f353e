"""Structured Streaming jobs that keep the mart and its reports up to date."""
