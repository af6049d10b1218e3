"""Load and validate deployment settings from a TOML file.

Each section maps to one of the library's options classes, and its keys map to that class's fields.
Unknown keys and values of the wrong type are rejected, so a typo cannot silently weaken redaction.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from os import PathLike
from pathlib import Path
from typing import Any, TypeVar, get_args

from afterglow.entities.extraction import Extraction
from afterglow.functions.redaction import ConfigPolicy
from afterglow.plans.daily_load import LoadOptions
from afterglow.plans.quality import QualityRules
from afterglow.plans.quarantine import FailureLimits
from afterglow.sources.folders import Cluster
from afterglow.sources.listing import FileRules

Options = TypeVar("Options")


@dataclass(frozen=True)
class WarehouseSettings:
    """Table storage settings: a metastore database, a directory, or both."""

    database: str = "meta"
    location: str | None = None
    hive_metastore: bool = False

    def __post_init__(self):
        if not (self.location or self.hive_metastore):
            raise ValueError("a warehouse needs a location, or hive_metastore = true")


@dataclass(frozen=True)
class LogSettings:
    """Scan mode for daily log discovery and the optional directory of ``collected`` log tables."""

    scan_mode: str = "date_subdir"
    collected: str | None = None


@dataclass(frozen=True)
class Settings:
    warehouse: WarehouseSettings
    clusters: tuple[Cluster, ...] = ()
    logs: LogSettings = LogSettings()
    files: FileRules = FileRules()
    load: LoadOptions = LoadOptions()
    quality: QualityRules = QualityRules()
    table_names: Mapping[str, str] = field(default_factory=dict)
    spark: Mapping[str, Any] = field(default_factory=dict)


def read_settings(path: str | PathLike) -> Settings:
    return parse_settings(Path(path).read_text(encoding="utf-8"))


def parse_settings(text: str) -> Settings:
    sections = tomllib.loads(text)

    def pop_section(name: str, kind: type[Options], **nested: Any) -> Options:
        return _parse_section(name, kind, sections.pop(name, {}), **nested)

    clusters = tuple(
        _parse_section(f"clusters.{name}", Cluster, values, cluster_name=name)
        for name, values in sections.pop("clusters", {}).items()
    )
    extraction = pop_section(
        "extraction", Extraction, config_policy=pop_section("configs", ConfigPolicy)
    )
    settings = Settings(
        warehouse=pop_section("warehouse", WarehouseSettings),
        clusters=clusters,
        logs=pop_section("logs", LogSettings),
        files=pop_section("files", FileRules),
        load=pop_section(
            "load",
            LoadOptions,
            extraction=extraction,
            limits=pop_section("limits", FailureLimits),
        ),
        quality=pop_section("quality", QualityRules),
        table_names=sections.pop("table_names", {}),
        spark=sections.pop("spark", {}),
    )
    if sections:
        raise ValueError(f"unknown sections: {', '.join(sections)}")
    return settings


def _parse_section(
    section: str, kind: type[Options], values: Any, **nested: Any
) -> Options:
    """Validate a section's ``values`` and instantiate ``kind`` with them and ``nested`` options."""
    if not isinstance(values, dict):
        raise ValueError(f"{section} must be a section")
    configurable_fields = [
        option for option in fields(kind) if option.name not in nested
    ]
    if unknown_keys := values.keys() - {option.name for option in configurable_fields}:
        raise ValueError(
            f"[{section}] has no setting {', '.join(sorted(unknown_keys))}"
        )
    kwargs = dict(nested)
    for option in configurable_fields:
        if option.name in values:
            kwargs[option.name] = _coerce_type(
                values[option.name], option.type, f"{section}.{option.name}"
            )
        elif option.default is MISSING:
            raise ValueError(f"[{section}] needs {option.name}")
    return kind(**kwargs)


def _coerce_type(value: Any, declared_type: Any, setting_name: str) -> Any:
    if declared_type == tuple[str, ...]:
        if isinstance(value, list) and all(isinstance(item, str) for item in value):
            return tuple(value)
        raise ValueError(f"{setting_name} must be a list of strings")
    expected_type, *_ = get_args(declared_type) or [declared_type]
    if type(value) is expected_type or (expected_type is float and type(value) is int):
        return expected_type(value)
    raise ValueError(f"{setting_name} must be of type {expected_type.__name__}")
