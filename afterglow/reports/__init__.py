"""Read-only reports over the warehouse and the raw event logs.

Each report takes ``(spark, source)``, where ``source`` is a warehouse or a directory of tables.
Most also take a ``scope`` that filters by day or cluster. Unless a report states that it uses the
latest record per key, rows are not deduplicated, so duplicate loads remain visible.
"""
