"""Policies for filtering, redacting and truncating application configs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterglow.functions.columns import ColumnOrName, any_of, fill_null, to_column

# Markers stored in the config table for redacted, truncated and null values.
REDACTED = "***redacted***"
TRUNCATED = "...(truncated)"
NO_VALUE = "None"

# Keywords that mark a key as sensitive, and prefixes of keys that configure credentials.
SENSITIVE_WORDS = ("password", "secret", "token", "credential", "key")
CREDENTIAL_PREFIXES = (
    "spark.authenticate.",
    "spark.hadoop.fs.s3a.",
    "spark.hadoop.fs.obs.",
)


@dataclass(frozen=True)
class ConfigPolicy:
    """Rules for storing config entries.

    Deny lists take precedence over allow lists. If both allow lists are empty, any key that is not
    denied is allowed. ``audit_only`` keeps the keys and blanks the values. ``max_configs_per_app``
    is a limit shared across all categories and environment events in a log.
    """

    allow_prefixes: tuple[str, ...] = ("spark.",)
    allow_keys: tuple[str, ...] = ()
    deny_prefixes: tuple[str, ...] = ()
    deny_keys: tuple[str, ...] = ()
    sensitive_keywords: tuple[str, ...] = SENSITIVE_WORDS
    collect_system_properties: bool = False
    collect_java_properties: bool = False
    redact_sensitive_values: bool = True
    audit_only: bool = False
    max_configs_per_app: int = 200
    max_value_length: int = 1024

    def __post_init__(self):
        if min(self.max_configs_per_app, self.max_value_length) < 0:
            raise ValueError(
                "max_configs_per_app and max_value_length cannot be negative"
            )

    def admits(self, key: ColumnOrName, category: ColumnOrName) -> Column:
        """Check whether the policy allows a config entry to be stored."""
        key = to_column(key)
        category_flags = {
            "system": self.collect_system_properties,
            "java": self.collect_java_properties,
        }
        excluded_categories = [
            name for name, enabled in category_flags.items() if not enabled
        ]
        is_collected = ~fill_null(to_column(category).isin(excluded_categories), False)
        is_allowed = is_collected & ~_matches_key_or_prefix(
            key, self.deny_keys, self.deny_prefixes
        )
        if self.allow_keys or self.allow_prefixes:
            is_allowed &= _matches_key_or_prefix(
                key, self.allow_keys, self.allow_prefixes
            )
        return is_allowed

    def is_secret(self, key: ColumnOrName) -> Column:
        lowered = F.lower(key)
        keywords = self.sensitive_keywords if self.redact_sensitive_values else ()
        return any_of(lowered.contains(keyword.lower()) for keyword in keywords)

    def stored_value(self, key: ColumnOrName, value: ColumnOrName) -> Column:
        """Redact, blank or truncate a value as the policy requires. This is idempotent."""
        redacted = F.when(self.is_secret(key), REDACTED)
        if self.audit_only:
            return redacted.otherwise("")
        text = fill_null(value, NO_VALUE)
        truncated = F.concat(text.substr(1, self.max_value_length), F.lit(TRUNCATED))
        return redacted.when(
            F.length(text) > self.max_value_length, truncated
        ).otherwise(text)


def _matches_key_or_prefix(
    key: Column, keys: tuple[str, ...], prefixes: tuple[str, ...]
) -> Column:
    return key.isin(list(keys)) | any_of(key.startswith(prefix) for prefix in prefixes)


DEFAULT_POLICY = ConfigPolicy()
STRICT_POLICY = ConfigPolicy(deny_prefixes=CREDENTIAL_PREFIXES, max_value_length=512)
AUDIT_POLICY = ConfigPolicy(
    allow_prefixes=(),
    deny_prefixes=CREDENTIAL_PREFIXES,
    collect_system_properties=True,
    collect_java_properties=True,
    audit_only=True,
)
