"""Filter and redact environment event properties at parse time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.functions.redaction import ConfigPolicy
from afterglow.sources.event_fields import ENVIRONMENT_UPDATE, EVENT_FIELDS
from afterglow.sources.events import is_event_type


def with_allowed_properties(events: DataFrame, policy: ConfigPolicy) -> DataFrame:
    """Replace the raw fields of environment events with the ``properties`` allowed by ``policy``.

    Each property has a ``place`` (its index in the source list), ``config_category``,
    ``config_key`` and ``config_value``, redacted as needed. If the raw fields are missing,
    ``events`` is returned unchanged.
    """
    raw_fields = EVENT_FIELDS[ENVIRONMENT_UPDATE].keys()
    if not raw_fields <= set(events.columns):
        return events
    property_arrays = F.array(
        _filter_properties("spark", policy), _filter_properties("system", policy)
    )
    properties = F.when(
        is_event_type(ENVIRONMENT_UPDATE), F.flatten(F.array_compact(property_arrays))
    )
    return events.withColumn("properties", properties).drop(*raw_fields)


def _filter_properties(section: str, policy: ConfigPolicy) -> Column:
    def build_entry(pair: Column, index: Column) -> Column:
        key = F.get(pair, 0)
        value = F.get(pair, 1)
        category = F.lit(section)
        if section == "system":
            category = F.when(key.startswith("java."), "java").otherwise(category)
        entry = F.struct(
            index.alias("place"),
            category.alias("config_category"),
            key.alias("config_key"),
            policy.stored_value(key, value).alias("config_value"),
        )
        is_valid = (F.array_size(pair) >= 2) & key.isNotNull()
        return F.when(is_valid & policy.admits(key, category), entry)

    json_key = f"{section.title()} Properties"
    nested_json = F.from_json("environment", f"`{json_key}` string")[json_key]
    is_nested = F.col("environment").rlike(r'^\{\s*"')
    properties_json = F.when(is_nested, nested_json).otherwise(
        F.col(f"{section}_properties")
    )
    return F.array_compact(
        F.transform(_parse_key_value_pairs(properties_json), build_entry)
    )


def _parse_key_value_pairs(properties: Column) -> Column:
    """Parse a JSON object or a JSON array of pairs into ``[key, value]`` arrays."""
    map_entries = F.map_entries(F.from_json(properties, "map<string, string>"))
    object_pairs = F.transform(
        map_entries, lambda entry: F.array(entry["key"], entry["value"])
    )
    # A single non-array entry breaks the fast path, so fall back to parsing entries individually.
    entries = F.from_json(properties, "array<string>")
    fallback_pairs = F.transform(
        entries, lambda entry: F.from_json(entry, "array<string>")
    )
    array_pairs = F.coalesce(
        F.from_json(properties, "array<array<string>>"), fallback_pairs
    )
    return F.when(properties.startswith("["), array_pairs).otherwise(object_pairs)
