"""Read tables, log directories and archives, and decode log lines into events."""
