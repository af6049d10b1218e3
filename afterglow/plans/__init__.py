"""Jobs that write data: loads, repairs, quality checks and exports.

Functions that take ``(spark, source)`` treat ``source`` as read-only input and write to
``warehouse``. If no warehouse is given, they write to a temporary one, giving a dry run that shows
what the job would do.
"""
