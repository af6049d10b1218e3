"""Thresholds shared by several jobs and reports."""

# Stage skew is the ratio of the maximum task duration to the median.
SKEW_THRESHOLD = 5
SEVERE_SKEW_THRESHOLD = 10

LONG_RUNNING_THRESHOLD_MS = 3_600_000
