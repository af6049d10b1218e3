"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

from afterglow.functions.dates import subtract_days
from afterglow.reports import estimates
from afterglow.tables import APPLICATIONS, SQL_EXECUTIONS
from tests.support.events import collected, task_end
from tests.support.tables import DAY, values, write_tables


def test_task_percentiles_are_within_rank_error_bound(spark, tmp_path):
    rng = Random(1)
    durations = [int(rng.lognormvariate(8, 2)) + 1 for _ in range(40_000)]
    for part in range(4):
        tasks = [
            task_end(0, duration_ms) for duration_ms in (*durations[part::4], 0, -5)
        ]
        write_tables(tmp_path, collected({f"log {part}": tasks}))
    write_tables(
        tmp_path, collected({"single": [task_end(0, 7)]}, cluster_name="quiet")
    )

    main_row, quiet_row = values(estimates.approx_task_percentiles(spark, tmp_path))
    assert quiet_row == ("quiet", DAY, 1, 7, 7, 7, 7)
    _, _, count, *percentiles, max_duration = main_row
    durations.sort()
    assert (count, max_duration) == (len(durations), durations[-1])
    for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
        min_rank = bisect_left(durations, estimate) + 1
        max_rank = bisect_right(durations, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - count / 1000 <= quantile * count <= max_rank + count / 1000
        )


def test_weekly_active_users_are_within_error_bound_and_ignore_duplicates(
    spark, tmp_path
):
    rng = Random(2)
    days = [subtract_days(DAY, days_ago) for days_ago in (0, 1, 6, 7, 20)]
    users = [f"user {i}" for i in range(30_000)]
    rows = [
        {"dt": rng.choice(days), "app_user": rng.choice(users)} for _ in range(40_000)
    ]
    rows += [{"dt": days[3], "app_name": name} for name in ("", "a", "A")]
    source = write_tables(tmp_path, {APPLICATIONS: rows})

    weeks = values(estimates.approx_weekly_active_users(spark, source))
    assert [week[1] for week in weeks] == sorted(days)
    for _, day, row_count, user_count, app_name_count in weeks:
        window_rows = [row for row in rows if subtract_days(day, 6) <= row["dt"] <= day]
        assert row_count == len(window_rows)
        assert app_name_count == len(
            {row["app_name"] for row in window_rows if "app_name" in row}
        )
        assert (
            abs(
                user_count
                / len({row["app_user"] for row in window_rows if "app_user" in row})
                - 1
            )
            < 0.03
        )

    write_tables(source, {APPLICATIONS: rows[::-3]})
    weeks_with_duplicates = values(estimates.approx_weekly_active_users(spark, source))
    assert [week[3:] for week in weeks_with_duplicates] == [week[3:] for week in weeks]


def test_finds_frequent_statements_in_long_tail_distribution(spark, tmp_path):
    statements = [f"SELECT {i}" for i in range(58_000)]
    statements += ["USE a"] * 1101 + ["use a"] * 300 + ["USE b"] * 299 + ["USE c"] * 300
    Random(3).shuffle(statements)
    for part in range(3):
        rows = [{"sql_text": text} for text in (*statements[part::3], None)]
        write_tables(tmp_path, {SQL_EXECUTIONS: rows})
    expected = [
        ("main", text, n, 60_000) for text, n in Counter(statements).items() if n >= 300
    ]
    assert values(estimates.approx_frequent_statements(spark, tmp_path)) == sorted(
        expected
    )
