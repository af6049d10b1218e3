"""Partitioned warehouse tables, their views and file layout, and the log ingestion ledger."""
