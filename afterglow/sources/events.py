"""Parse log lines into typed events, entirely in the JVM and without a shuffle.

A line is a valid event if it is exactly one JSON object whose ``Event`` is a non-empty string. The
event type (``kind``) is the part of that string after the last dot. Each line is parsed once, with
a schema pruned to the requested fields. Both batch and streaming DataFrames are supported.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.functions.columns import any_of, with_pushdown_barrier
from afterglow.sources.event_fields import EVENT_TYPE_PREFIX, EventFields
from afterglow.sources.json_fields import Field, FieldSource, as_text

# Accept only standard JSON, and lift the parser limits because large query plans exceed them.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "doubtful",
}

# The key is random so that an input line cannot close or spoof the envelope it is wrapped in.
_ENVELOPE_SENTINEL = uuid.uuid4().hex

# Types for which the parser can reject a value, mapped to their variant schema names.
_STRICT_TYPES = {
    "bigint": ["BIGINT"],
    "boolean": ["BOOLEAN"],
    "array<bigint>": ["ARRAY<BIGINT>", "ARRAY<VOID>"],
}

# Above this many event types, a single regex is faster than one substring search per type.
_MAX_SUBSTRING_SEARCHES = 2


def decode(lines_df: DataFrame, fields: EventFields) -> DataFrame:
    """Decode the event types in ``fields``, replacing ``line`` with ``kind`` and their fields.

    A text prefilter drops irrelevant lines before parsing, so most loads avoid parsing task
    events.
    """
    candidates_df = lines_df.filter(may_match_event_type(fields))
    return (
        parse_lines(candidates_df, fields).filter(is_event_type(*fields)).drop("line")
    )


def parse_lines(lines_df: DataFrame, fields: EventFields | None = None) -> DataFrame:
    """Parse every line, adding ``kind`` (null for invalid events) and any requested ``fields``.

    A field is treated as missing for event types that do not define it.
    """
    # JSON allows duplicate keys (the last value wins), but variant parsing rejects them by default.
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    column_defs = _group_fields_by_column(fields or {})
    path_types = {"Event": "variant", _ENVELOPE_SENTINEL: "boolean"}
    for definitions in column_defs.values():
        path_types.update(
            (source.path, source.parsed_as)
            for field in definitions
            for source in field.spellings
        )

    event_name = F.when(_is_single_json_value(), as_text(_get_parsed_field("Event")))
    event_type = F.when(F.col("_name") != "", F.substring_index("_name", ".", -1))
    return (
        lines_df.withColumn(
            "_envelope", with_pushdown_barrier(_parse_with_envelope(path_types))
        )
        .withColumn("_event", F.get("_envelope.content", 0))
        .withColumn("_second_look", F.try_parse_json("_envelope.doubtful"))
        .withColumn("_name", event_name)
        .withColumn("_name", with_pushdown_barrier(F.col("_name")))
        .withColumn("kind", event_type)
        .select(
            *lines_df.columns,
            "kind",
            *(
                _extract_field_value(column_defs[name]).alias(name)
                for name in column_defs
            ),
        )
    )


def may_match_event_type(event_types: Collection[str]) -> Column:
    """Build a cheap prefilter on ``line`` with no false negatives and few false positives."""
    line = F.col("line")
    names = [event_type.removeprefix(EVENT_TYPE_PREFIX) for event_type in event_types]
    if len(names) <= _MAX_SUBSTRING_SEARCHES:
        contains_event_type = any_of(line.contains(name) for name in names)
    else:
        contains_event_type = line.rlike(f'{EVENT_TYPE_PREFIX}(?:{"|".join(names)})"')
    has_unicode_escape = line.contains("\\u00")
    return contains_event_type | has_unicode_escape


def is_event_type(*event_types: str) -> Column:
    return F.col("kind").isin(*event_types)


def _group_fields_by_column(fields: EventFields) -> dict[str, dict[Field, list[str]]]:
    """Map each output column to its field definitions and the event types that use each one."""
    column_defs = defaultdict(lambda: defaultdict(list))
    for event_type in fields:
        for name, field in fields[event_type].items():
            column_defs[name][field].append(event_type)
    return column_defs


def _extract_field_value(definitions: Mapping[Field, list[str]]) -> Column:
    """Return the first non-null source value for the row's event type, or the field default."""
    candidates = (
        source.value(
            _get_parsed_field(source.path),
            applies=is_event_type(*event_types) & _is_last_occurrence(source),
        )
        for field, event_types in definitions.items()
        for source in field.spellings
    )
    defaults = (
        F.lit(field.default) for field in definitions if field.default is not None
    )
    return F.coalesce(*candidates, *defaults)


def _is_last_occurrence(source: FieldSource) -> Column:
    """Check that the parsed value comes from the last occurrence of its key.

    For duplicate keys, the parser keeps the last value of the expected type, which may be from an
    earlier occurrence.
    """
    if source.parsed_as not in _STRICT_TYPES:
        return F.lit(True)
    path = "".join(f"['{key}']" for key in source.path.split("/"))
    last_value = F.try_variant_get(
        "_second_look", f"$['{_ENVELOPE_SENTINEL}'][0]{path}", "variant"
    )
    has_expected_type = F.schema_of_variant(last_value).isin(
        _STRICT_TYPES[source.parsed_as]
    )
    return F.isnull("_second_look") | has_expected_type


def _parse_with_envelope(path_types: Mapping[str, str]) -> Column:
    """Parse ``line`` as the ``content`` of a JSON envelope, using the types in ``path_types``.

    The parser stops after the first value and ignores trailing content. The envelope detects this:
    a line holds exactly one value if the sentinel immediately follows that value.
    """
    envelope = F.concat(
        F.lit(f'{{"{_ENVELOPE_SENTINEL}":['),
        "line",
        F.lit(f',{{"{_ENVELOPE_SENTINEL}":true}}]}}'),
    )
    schema_template = "struct<`{}`: array<{}>, doubtful: string>"
    json_schema = schema_template.format(
        _ENVELOPE_SENTINEL, _build_struct_ddl(path_types, str)
    )
    parsed = F.from_json(envelope, json_schema, _PARSER_OPTIONS)
    return parsed.cast(
        schema_template.format(
            "content", _build_struct_ddl(path_types, _struct_field_name)
        )
    )


def _is_single_json_value() -> Column:
    """Check that the line is exactly one well-formed JSON value.

    Type mismatches and malformed JSON both populate the corrupt record column. Reparsing it as a
    variant distinguishes the two.
    """
    has_sentinel = F.get("_envelope.content", 1)[_ENVELOPE_SENTINEL]
    return has_sentinel & (F.isnull("_envelope.doubtful") | F.isnotnull("_second_look"))


def _build_struct_ddl(
    path_types: Mapping[str, str], format_name: Callable[[str], str]
) -> str:
    """Build the DDL for a nested struct from a mapping of paths to leaf types."""
    children = defaultdict(dict)
    for path, leaf_type in path_types.items():
        key, _, subpath = path.partition("/")
        children[key][subpath] = leaf_type
    field_ddls = (
        f"`{format_name(key)}`: {child_types.get('') or _build_struct_ddl(child_types, format_name)}"
        for key, child_types in children.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def _struct_field_name(key: str) -> str:
    """Escape uppercase letters so keys like ``error`` and ``Error`` do not collide as columns."""
    return re.sub("[A-Z]", r"^\g<0>", key)


def _get_parsed_field(path: str) -> Column:
    return F.col(
        ".".join(
            ["_event", *(f"`{_struct_field_name(key)}`" for key in path.split("/"))]
        )
    )
