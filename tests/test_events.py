"""Tests for decoding event log lines. Malformed inputs are intentional."""

import pytest

from afterglow.sources.event_fields import (
    APPLICATION_START,
    EVENT_FIELDS,
    JOB_END,
    JOB_START,
    SQL_END,
    SQL_START,
    select_event_fields,
)
from afterglow.sources.events import decode, parse_lines
from afterglow.tables import LOG_LINES
from tests.support.events import event, job_start, to_log_line_rows, sql_end, sql_start
from tests.support.tables import create_dataframe


@pytest.fixture
def lines(spark):
    return lambda *raw_lines: create_dataframe(
        spark, LOG_LINES, to_log_line_rows({"log": raw_lines})
    )


def column(df, name):
    return [row[name] for row in df.orderBy("line_no").collect()]


@pytest.mark.parametrize(
    "fields", [None, EVENT_FIELDS], ids=["no fields", "all fields"]
)
def test_event_must_be_single_valid_json_object_with_event_name(lines, fields):
    cases = {
        ' \t{"Event":"a.b.Note"}\r': "Note",
        '{"Event":"First","Event":"Last"}': "Last",
        '{"Event":"7"}': "7",
        '{"Event":"ends."}': "",
        '{"Event":"Mistyped","Job ID":"x","Stage Info":[1]}': "Mistyped",
        '{"Event":"Torn"': None,
        '{"Event":"SparkListenerJobStart","Job ID":3}],"x":[': None,
        '1],"content":[{"Event":"Reopened"}': None,
        '{"Event":"Tail"} x': None,
        '{"Event":"Bracket"}]}': None,
        '{"Event":"A"}{"Event":"B"}': None,
        '{"Event":"A"},{"Event":"B"}': None,
        '{"Event":"Inner","Stage Info":{"Stage ID":tru}}': None,
        '{"Event":"Number","x":NaN}': None,
        "{'Event':'Quotes'}": None,
        '[{"Event":"Listed"}]': None,
        '{"event":"Case"}': None,
        '{"Event":7}': None,
        '{"Event":{"a":"b"}}': None,
        '{"Event":""}': None,
        "null": None,
        "": None,
    }
    event_types = column(parse_lines(lines(*cases), fields), "kind")
    assert dict(zip(cases, event_types, strict=True)) == cases


def test_text_prefilter_does_not_drop_or_add_events(lines):
    escaped_line = '{"Job ID":1,"Event":"SparkListener\\u004aobStart"}'
    nested_match_line = event("Note", {"Job ID": 2, "about": {"Event": JOB_START}})
    events_df = decode(
        lines(escaped_line, nested_match_line, job_start(3)),
        select_event_fields([JOB_START]),
    )
    assert column(events_df, "job_id") == [1, 3]


def test_type_mismatch_yields_null_without_affecting_other_fields(lines):
    mistyped_line = event(
        "ApplicationStart",
        {"App ID": 7, "Timestamp": "12", "App Name": "", "User": "7"},
    )
    (row,) = decode(
        lines(mistyped_line), select_event_fields([APPLICATION_START])
    ).collect()
    assert (row.app_id, row.event_time, row.app_name, row.app_user) == (
        None,
        None,
        None,
        "7",
    )


def test_uses_first_populated_field_alias(lines):
    events_df = decode(
        lines(
            sql_end(
                0, at=5, timestamp=0, Timestamp=9, error="", Error={"Message": "boom"}
            ),
            sql_end("x", execution_id="012", exception={"code": 1}, job_ids=4),
        ),
        select_event_fields([SQL_END]),
    )
    assert column(events_df, "execution_id") == [0, 12]
    assert column(events_df, "event_time") == [5, None]
    assert column(events_df, "error") == ["boom", None]
    assert column(events_df, "job_ids") == [None, [4]]


def test_duplicate_key_uses_last_value(lines):
    fields = '"Job ID":1,"Job ID":2,"Job Result":{"Result":"a","Result":"b"}'
    line = f'{{"Event":"{JOB_END}",{fields}}}'
    (row,) = decode(lines(line), select_event_fields([JOB_END])).collect()
    assert (row.job_id, row.job_result) == (2, "b")


def test_duplicate_key_is_null_when_last_value_has_wrong_type(lines):
    payloads = [
        '"Job ID":1,"Job ID":"x"',
        '"Job ID":"x","Job ID":2',
        '"Job ID":3,"Stage IDs":"x"',
    ]
    lines_df = lines(*(f'{{"Event":"{JOB_START}",{fields}}}' for fields in payloads))
    assert column(decode(lines_df, select_event_fields([JOB_START])), "job_id") == [
        None,
        2,
        3,
    ]


def test_ignores_fields_from_other_event_types(lines):
    line = event("ApplicationStart", {"Job ID": 5})
    events_df = decode(lines(line), select_event_fields([APPLICATION_START, JOB_START]))
    assert column(events_df, "job_id") == [None]


def test_large_and_deeply_nested_events_are_not_truncated(lines):
    large_line = sql_start(1, "SELECT " + "x" * 21_000_000)
    nested_line = (
        sql_start(2, "SELECT 2")[:-1]
        + ',"sparkPlanInfo":'
        + "[" * 3000
        + "]" * 3000
        + "}"
    )
    events_df = decode(
        lines(large_line, nested_line), select_event_fields([SQL_START], "description")
    )
    assert list(map(len, column(events_df, "description"))) == [21_000_007, 8]


def test_rejects_unknown_field():
    with pytest.raises(ValueError, match="no field"):
        select_event_fields([JOB_START], "host")
