"""Command-line interface for scheduled and interactive use."""
