from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from afterglow.functions import dates, numbers, paths, sql_text
from afterglow.functions.redaction import (
    AUDIT_POLICY,
    REDACTED,
    TRUNCATED,
    ConfigPolicy,
)


@pytest.fixture
def check(spark):
    """Assert that a column expression over ``x`` (and optionally ``y``) returns the expected values."""

    def assert_column_results(column, cases, data_type="string"):
        inputs = [
            value if isinstance(value, tuple) else (value, None) for value in cases
        ]
        results = (
            spark.createDataFrame(inputs, f"x {data_type}, y {data_type}")
            .select(column)
            .collect()
        )
        assert {
            value: row[0] for value, row in zip(cases, results, strict=True)
        } == cases

    return assert_column_results


def test_elapsed_time_is_never_negative_or_null(check):
    cases = {
        (10, 25): 15,
        (25, 10): 0,
        (10, None): 0,
        (None, 10): 0,
        (-(2**63), 2**63 - 1): 0,
    }
    check(numbers.elapsed("x", "y"), cases, "bigint")


def test_floor_division_is_exact_and_rounds_down(check):
    check(
        numbers.floor_div("x", 3),
        {x: x // 3 for x in (-4, -3, 0, 5, 2**62 + 1)},
        "bigint",
    )


def test_safe_ratio_returns_zero_when_undefined(check):
    check(
        numbers.safe_ratio("x", "y"),
        {(1, 4): 0.25, (1, 0): 0.0, (None, 2): 0.0},
        "bigint",
    )


def test_exceeds_fraction_is_false_at_threshold(check):
    cases = {(29, 100): False, (87, 300): False, (88, 300): True, (0, 0): False}
    check(numbers.exceeds_fraction("x", "y", 0.29), cases, "bigint")


@pytest.mark.parametrize("unit", [numbers.SECOND_MS, numbers.HOUR_MS, numbers.GIGABYTE])
def test_unit_conversion_matches_decimal_half_up_rounding(check, unit):
    midpoints = [unit * odd // 200 for odd in (*range(-99, 1999, 2), 1_999_975)]
    cases = {
        amount: float((Decimal(amount) / unit).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for midpoint in midpoints
        for amount in (midpoint - 1, midpoint, midpoint + 1)
    }
    check(numbers.convert_units("x", unit), cases, "bigint")


def test_parses_memory_sizes_to_megabytes(check):
    cases = {
        "4G": 4096,
        "512mb": 512,
        "2048k": 2,
        "1t": 2**20,
        "300": 300,
        "4g0": None,
        "": None,
    }
    check(numbers.parse_size_mb("x"), cases)


@pytest.mark.parametrize(
    "text", ["2026-3-8", "20260308", "2026-02-30", "2026-03-08\n", "", None]
)
def test_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        dates.validate_date(text)


def test_date_arithmetic():
    assert dates.subtract_days("2024-03-01", 1) == "2024-02-29"
    assert dates.first_of_month("2024-03-31") == "2024-03-01"
    assert dates.yesterday() < dates.today()


def test_timestamps_are_interpreted_in_utc(check):
    check(
        dates.millis_to_date_str("x"),
        {0: "1970-01-01", -1: "1969-12-31", None: None},
        "bigint",
    )
    check(dates.millis_to_hour("x"), {0: 0, -1: 23, 7_199_999: 1}, "bigint")
    check(
        dates.is_on_date("x", "1970-01-01"),
        {86_399_999: True, 86_400_000: False},
        "bigint",
    )
    utc_timestamp = dates.in_utc(F.timestamp_millis("x"))
    check(
        utc_timestamp,
        {1_772_950_000_123: datetime(2026, 3, 8, 6, 6, 40, 123_000)},
        "bigint",
    )


def test_format_date_substitutes_only_year_month_and_day(check):
    cases = {"yyyy/MM/dd": "2026/03/08", "day=yyyyMMdd": "day=20260308"}
    check(dates.format_date(F.lit("2026-03-08"), "x"), cases)


def test_path_parsing(check):
    check(
        paths.path_app_id("x"),
        {"/a/b.inprogress.inprogress": "b.inprogress", "b.gz": "b.gz"},
    )
    check(
        paths.folder_depth("x", F.lit("/a")), {"/a/f": 0, "/a/b/c/f": 2, "/ab/f": None}
    )
    cases = {
        "/application_1772928000000_1": 1772928000000,
        "/application_1772928000000_1/x": None,
    }
    check(paths.name_time("x"), cases)
    check(
        paths.decode_uri_path("x"),
        {"file:/a+b%20c": "file:/a+b c", "file:/a+b": "file:/a+b"},
    )


def test_distinguishes_sql_statements_from_call_sites(check):
    cases = {
        "\n select 1": True,
        "settle": True,
        "select at \t": True,
        "show at App.scala:12": False,
        "SELECT 1\n-- job.py:3": False,
        "collect": False,
        "-- note\nSELECT 1": False,
    }
    check(sql_text.looks_like_sql("x"), cases)
    check(
        sql_text.statement("x", "y"),
        {("a at b", "USE x"): "a at b", (" ", "USE x"): "USE x"},
    )


def test_sql_templates_replace_literals_with_placeholders(check):
    cases = {
        "SELECT  a1 FROM T\nWHERE b IN (1, 2,'x\ny')": "select a1 from t where b in (?)",
        "É 1.5 'open": "É ?.? 'open",
        "x in (" + "1, " * 50_000 + "1)": "x in (?)",
    }
    check(sql_text.template("x"), cases)


def test_error_signatures_mask_identifiers_and_strip_stack_traces(check):
    cases = {
        "Table not found: core.orders": "Table not found: ?",
        "java.io.IOException: lost blk_42\n\tat B.c(B.java:1)\n\t... 3 more\nCaused by: 'x'\n\ta": (
            "java.io.IOException: lost ? Caused by: ?"
        ),
        "Can't resolve `a`, it's gone": "Can't resolve ?, it's gone",
        None: None,
    }
    check(sql_text.error_signature("x"), cases)


def test_extracts_operators_from_both_plan_formats(check):
    cases = {
        "== Physical Plan ==\n*(2) Sort [a]\n+- Exchange x\n   +- *(1) Sort": [
            "Sort",
            "Exchange",
        ],
        "== Physical Plan ==\n* Union (2)\n:- Range (1)\n\n(1) Range\nOutput": [
            "Union",
            "Range",
        ],
    }
    check(sql_text.extract_plan_operators("x"), cases)


def test_extracts_source_and_target_tables(check):
    check(
        sql_text.extract_insert_target("x"),
        {" insert\ninto table a.b x": "a.b", "select 1": ""},
    )
    check(
        sql_text.extract_source_tables("x"),
        {"from a.b join a.b, x.y rejoin c.d from e": ["a.b"]},
    )


def test_parse_id_list_requires_valid_integer_array(check):
    cases = {
        "[2, 2,10]": [2, 10],
        "[1, 2": None,
        "[1]]": None,
        '["1"]': None,
        "[1.0]": None,
    }
    check(sql_text.parse_id_list("x"), cases)


def test_config_denylist_takes_precedence_over_allowlist(check):
    policy = ConfigPolicy(allow_keys=("os.name", "spark.a"), deny_keys=("spark.a",))
    cases = {
        ("spark.a", "spark"): False,
        ("spark.ab", None): True,
        ("os.name", "spark"): True,
        ("os.name", "system"): False,
        ("os.arch", "spark"): False,
    }
    check(policy.admits("x", "y"), cases)
    check(
        ConfigPolicy(allow_prefixes=()).admits("x", "y"), {("anything", "spark"): True}
    )


def test_config_values_are_redacted_and_truncated_idempotently(check):
    # The password is a dummy value.
    cases = {
        ("db.PassWord", "opensesame"): REDACTED,
        ("a", "😀" * 6): "😀" * 5 + TRUNCATED,
        ("a", "12345"): "12345",
        ("a", None): "None",
    }
    policy = ConfigPolicy(max_value_length=5)
    check(policy.stored_value("x", "y"), cases)
    check(policy.stored_value("x", policy.stored_value("x", "y")), cases)
    check(
        AUDIT_POLICY.stored_value("x", "y"),
        {("a", "1"): "", ("a.token", "1"): REDACTED},
    )
    check(
        ConfigPolicy(redact_sensitive_values=False).stored_value("x", "y"),
        {("key", "1"): "1"},
    )
