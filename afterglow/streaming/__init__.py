"""Structured Streaming jobs that incrementally process the logs and the ledger.

Each job takes ``(spark, source)``, where ``source`` is a directory of tables, processes all
available data, and returns the current result. Rerunning with the same ``state_dir`` resumes from
the checkpoint. Pass ``TriggerOptions`` with an ``interval`` to keep the job running instead.

Log lines can arrive out of order and arbitrarily late, and a late line can change an earlier
result. No job sets a watermark, so late data is never dropped.
"""
