"""Random tables sampled from small value pools, so ties, duplicates, nulls and boundary values are common.

The logs are intentionally unrealistic: events appear in any order, and any field may be missing or
have the wrong type. All secrets in them are fake.
"""

import json
from datetime import datetime
from random import Random

from afterglow import tables
from afterglow.tables import Table

CLUSTERS = ["north", "south"]
DAYS = ["2026-02-07", "2026-03-03", "2026-03-08"]
TIMESTAMPS = [
    datetime(2026, 3, 8),
    datetime(2026, 3, 8, 23, 59, 59, 999000),
    datetime(2026, 3, 9),
]
MIDNIGHT_MS = 1_772_928_000_000
EPOCH_MILLIS = [
    0,
    *(MIDNIGHT_MS + offset for offset in (-1, 0, 1, 7, 40, 1005, 600_000, 90_000_000)),
]
STATEMENTS = [
    "SELECT 1",
    " \n select * from raw.a JOIN raw.b where x in (1, 2,3) and y = 'it''s\n5' ",
    "INSERT INTO mart.c SELECT * FROM raw.a",
    "insert overwrite table mart.d select * from mart.c join mart.e on t1 = 2",
    "INSERT INTO TABLE mart.e SELECT * FROM mart.d JOIN mart.e",
    "insert into loop.x select * from loop.y",
    "insert into loop.y select * from loop.x",
    "settle 'unpaired",
    "SELECT now() AT TIME ZONE 'UTC'",
    "count at App.scala:3",
    "SELECT É, '😀' " + "😀" * 120,
    " \t",
    "",
]
CONFIG_KEYS = [
    "spark.executor.memory",
    "spark.driver.memory",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.enabled",
    "spark.ssl.keyPassword",
    "spark.authenticate.secret",
    "Spark.odd",
    "java.version",
]
EDGE_CASE_CONFIG_VALUES = [
    "8g",
    "16g",
    "true",
    "TRUE",
    "",
    " padded ",
    "made-up",
    "é" * 513,
    "😀" * 1025,
]

_VALUES_BY_COLUMN = {
    "cluster_name": CLUSTERS,
    "dt": DAYS,
    "process_date": DAYS,
    "app_id": ["hot"] * 12 + [f"app_{number}" for number in range(24)],
    "file_path": [
        f"/logs/app_{number}{suffix}"
        for number in range(9)
        for suffix in ("", ".inprogress")
    ],
    "app_name": ["daily"] * 4 + ["Daily", "", "报表", "～", "😀"],
    "app_user": ["ada", "Ada", ""],
    "status": ["FINISHED"] * 4
    + ["FAILED"] * 3
    + ["SUCCEEDED"] * 2
    + ["KILLED", "failed"],
    "duration_ms": [-1005, 0, 5, 1005, 1005, 2675, 300, 3_600_000, 3_600_001],
    "skew_factor": [0.0, 1.5, 5.0, 5.01, 10.0, 10.5, 10.5],
    "shuffle_read_bytes": [0, -1, 2**27, 2**30, 5 * 2**40],
    "shuffle_write_bytes": [0, 1, 2**27, 3 * 2**27],
    "execution_id": list(range(14)),
    "sql_text": STATEMENTS,
    "physical_plan_description": [
        "== Physical Plan ==\n*(2) Sort\n:- Exchange\n   +- Sort",
        "",
    ],
    "job_ids": [
        "[]",
        "[1, 2]",
        "[2,2,9]",
        " [0] ",
        "[1,",
        "",
        "[1.5]",
        '["1"]',
        "[1]x",
        "3",
    ],
    "severity": ["CRITICAL", "WARNING", "INFO"],
    "config_key": CONFIG_KEYS,
    "config_value": EDGE_CASE_CONFIG_VALUES,
    "config_category": ["spark", "spark", "system", "java"],
}
_LEDGER_STATUSES = ["SUCCESS", "FAILED", "FAILED", "PROCESSING"]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = Random(seed)
    files = [_generate_log_file_row(rng, number) for number in range(40)]
    lines = [
        {"file_path": path, "line_no": 3 * number, "line": _generate_log_line(rng)}
        for path in [file["file_path"] for file in files[2:]] + ["/unlisted"]
        for number in range(rng.choice([2, 30, 150]))
    ]
    rng.shuffle(lines)
    clusters = [
        {"cluster_name": "north", "event_log_dir": "/north", "use_date_subdir": True},
        {
            "cluster_name": "south",
            "event_log_dir": "/south",
            "date_dir_format": "yyyy/MM/dd",
        },
    ]
    warehouse_tables = (*tables.HISTORY_TABLES, tables.DIAGNOSIS)
    rows_by_table = {
        table: [_generate_table_row(rng, table) for _ in range(400)]
        for table in warehouse_tables
    }
    return {
        tables.LOG_CLUSTERS: clusters,
        tables.LOG_FILES: files,
        tables.LOG_LINES: lines,
        **{table: rows + rows[:40] for table, rows in rows_by_table.items()},
    }


def _generate_table_row(rng: Random, table: Table) -> dict:
    row = {}
    for name, data_type in table.types.items():
        default_values = EPOCH_MILLIS if name.endswith("_time") else [0, 1, 2, 3]
        default_values = {"timestamp_ntz": TIMESTAMPS, "string": ["1", "10", "x"]}.get(
            data_type, default_values
        )
        row[name] = rng.choice(_VALUES_BY_COLUMN.get(name, default_values))
    if table == tables.LEDGER:
        error = rng.choice([None, "lost", "Lost"])
        return row | {"status": rng.choice(_LEDGER_STATUSES), "error_msg": error}
    return row | {name: None for name in table.attributes if rng.random() < 0.12}


def _generate_log_file_row(rng: Random, file_index: int) -> dict:
    cluster = rng.choice([*CLUSTERS, "unconfigured"])
    dir_suffix = rng.choice(
        ["", "/2026-03-08", "/2026-03-09/late", "/a/b/c", "/a/b/c/d", "-old"]
    )
    prefix = rng.choice(
        ["application_1773014400000_", "application_17730144000000_", ".hidden"]
    )
    extension = rng.choice(["", "", "", "", ".inprogress", ".tmp"])
    return {
        "file_path": f"/{cluster}{dir_suffix}/{prefix}{file_index}{extension}",
        "cluster_name": cluster,
        "modification_time": rng.choice(TIMESTAMPS),
        "length": rng.choice([0, 52_428_800, 52_428_801]),
        "io_error": rng.choice([None] * 8 + ["", "😀" * 501]),
    }


def _generate_log_line(rng: Random) -> str:
    event_type, fields = _event(rng)
    event_name = rng.choice(["", "", "org.example."]) + f"SparkListener{event_type}"
    payload = {"Event": event_name, **_corrupt_fields(rng, fields)}
    line = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    corrupt_lines = [
        line[:-1],
        line + line,
        line + "]",
        f"[{line}]",
        f" \t{line}\r",
        "",
        '{"Event":7}',
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.08 else line


def _corrupt_fields(rng: Random, fields: dict) -> dict:
    """Return a copy of ``fields`` with random entries dropped or replaced by invalid values."""
    corrupted = {}
    for key, value in fields.items():
        if rng.random() > 0.1:
            is_struct = isinstance(value, dict) and not key.endswith(" Properties")
            corrupted[key] = _corrupt_fields(rng, value) if is_struct else value
        elif rng.random() < 0.6:
            wrong_type_value = 7 if isinstance(value, str) else "x7"
            corrupted[key] = rng.choice([None, "", 1.5, {}, wrong_type_value])
    return corrupted


def _event(rng: Random) -> tuple[str, dict]:
    choice = rng.choice

    def small_int() -> int:
        return rng.randrange(4)

    def make_metrics(*names: str) -> dict:
        return {name: choice([0, 3, 200, 201, 2**33]) for name in names}

    def make_properties() -> dict | list:
        pairs = [
            [choice(CONFIG_KEYS), choice([*EDGE_CASE_CONFIG_VALUES, None])]
            for _ in range(6)
        ]
        pairs[3:3] = [
            [f"spark.filler.{number}", "1"] for number in range(choice([0, 0, 0, 98]))
        ]
        return choice([dict(pairs), [["spark.lonely"], *pairs]])

    def make_stage_fields() -> dict:
        metrics = {
            "Input Metrics": make_metrics("Bytes Read", "Records Read"),
            "Output Metrics": make_metrics("Bytes Written", "Records Written"),
            "Shuffle Read Metrics": make_metrics(
                "Total Bytes Read", "Total Records Read"
            ),
            "Shuffle Write Metrics": make_metrics(
                "Shuffle Bytes Written", "Shuffle Records Written"
            ),
        }
        info = {
            "Stage ID": small_int(),
            "Stage Attempt ID": choice([0, 0, 1]),
            "Stage Name": choice(["map", "save"]),
            "Number of Tasks": small_int(),
            "Number of Failed Tasks": small_int(),
            "Parent IDs": [small_int(), small_int()],
            "Submission Time": choice(EPOCH_MILLIS),
            "Completion Time": choice(EPOCH_MILLIS),
            "Failure Reason": choice([None, None, "lost"]),
        }
        return {"Stage Info": {**info, "Task Metrics": metrics}}

    def make_task_fields() -> dict:
        return {
            "Stage ID": small_int(),
            "Stage Attempt ID": choice([0, 0, 1]),
            "Task End Reason": {
                "Reason": choice(["Success", "TaskKilled", "FetchFailed"])
            },
            "Task Info": {
                "Task ID": rng.randrange(30),
                "Executor ID": str(small_int()),
                "Host": choice(["a", "A", "10.0.0.1"]),
                "Launch Time": choice(EPOCH_MILLIS[1:4]),
                "Finish Time": choice(EPOCH_MILLIS),
                "Failed": choice([True, False, False]),
                "Killed": choice([True, False, False]),
            },
            "Task Metrics": {
                **make_metrics("JVM GC Time", "Peak Execution Memory"),
                "Input Metrics": make_metrics("Bytes Read"),
                "Output Metrics": make_metrics("Bytes Written"),
                "Shuffle Read Metrics": make_metrics(
                    "Remote Bytes Read", "Local Bytes Read"
                ),
                "Shuffle Write Metrics": make_metrics("Shuffle Bytes Written"),
            },
        }

    def make_sql_fields() -> dict:
        return {
            choice(["executionId", "Execution ID", "execution_id"]): choice(
                [small_int(), "2", "03"]
            ),
            choice(["sqlText", "SQL Text", "sql", "other"]): choice(
                [*STATEMENTS, *[None] * 20]
            ),
            "description": choice(STATEMENTS),
            "timestamp": choice([0, None, MIDNIGHT_MS]),
            choice(["time", "Timestamp"]): choice(EPOCH_MILLIS),
            choice(["physicalPlanDescription", "physicalPlan"]): "Scan",
            choice(["error", "Error"]): choice(
                [None, None, {"Message": "é" * 1001}, {"code": 1}]
            ),
            choice(["exception", "Exception"]): choice(
                [None, None, "boom", {"message": "bang"}]
            ),
            choice(["jobIds", "Job IDs", "job_ids"]): choice(
                [None, small_int(), [10, small_int()], []]
            ),
        }

    def make_environment_fields() -> dict:
        property_groups = {
            "Spark Properties": make_properties(),
            "System Properties": make_properties(),
        }
        nested_update = choice([None, {}, {"Spark Properties": make_properties()}])
        return {**property_groups, "Environment Update": nested_update}

    def make_lifecycle_fields() -> dict:
        return {
            "App ID": choice(["hot", "app_1", "app_2", "app_3"]),
            "App Name": choice(["daily", "报表"]),
            "User": choice(["ada", "7"]),
            "Spark Version": "3.5.1",
            "Timestamp": choice(EPOCH_MILLIS),
            "Job ID": small_int(),
            "Submission Time": choice(EPOCH_MILLIS),
            "Completion Time": choice(EPOCH_MILLIS),
            "Stage IDs": [small_int() for _ in range(small_int())],
            "Properties": {"spark.sql.execution.id": str(small_int())},
            "Job Result": choice(
                [{"Result": "JobSucceeded"}, "Unsuccessful", {"result": "Lost"}]
            ),
            "Executor ID": str(small_int()),
            "Executor Info": {
                "Host": "a",
                "Total Cores": small_int(),
                **make_metrics("Maximum Memory"),
            },
        }

    field_builders = {
        **dict.fromkeys(["ApplicationStart", "ApplicationEnd"], make_lifecycle_fields),
        **dict.fromkeys(
            ["JobStart", "JobEnd", "ExecutorAdded", "ExecutorRemoved"],
            make_lifecycle_fields,
        ),
        **dict.fromkeys(["StageSubmitted", "StageCompleted"], make_stage_fields),
        **dict.fromkeys(["TaskStart", "TaskEnd"], make_task_fields),
        **dict.fromkeys(["SQLExecutionStart", "SQLExecutionEnd"], make_sql_fields),
        "EnvironmentUpdate": make_environment_fields,
    }
    event_type = choice([*field_builders, *["TaskEnd"] * 10])
    return event_type, field_builders[event_type]()
