"""Structured Streaming versions of the trip cleaning and KPIs."""
