"""Shared test data builders and assertion helpers. All generated data is synthetic."""
