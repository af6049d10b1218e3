"""Aggregate log events into applications, jobs, stages, executors, SQL executions and configs.

Event order matters, but logs are never replayed sequentially. The latest start is found with a max
over line numbers, and comparing two such maxima checks that an end follows its start. Events can
therefore be processed in any order, and a very large log is aggregated in parallel by many tasks.
"""
