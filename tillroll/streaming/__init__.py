"""Structured Streaming jobs that keep cleaning, reports and scores current."""
