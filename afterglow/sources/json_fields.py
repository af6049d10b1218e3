"""Typed field definitions for loosely typed JSON.

A field is null if it is missing, empty or of the wrong type. It may have several alternative
paths, in which case the first non-null value is used. In a path, ``/`` separates nested keys.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldSource:
    """A JSON path, the data type to parse it as, and an optional conversion.

    A value equal to ``blank`` is treated as missing.
    """

    path: str
    parsed_as: str
    convert: Callable[[Column], Column] | None = None
    blank: object = None

    def value(self, parsed: Column, applies: Column) -> Column:
        value = F.when(applies, self.convert(parsed) if self.convert else parsed)
        return value if self.blank is None else F.nullif(value, F.lit(self.blank))


@dataclass(frozen=True)
class Field:
    spellings: tuple[FieldSource, ...]
    default: object = None

    @classmethod
    def at(
        cls, paths: Iterable[str], parsed_as: str, *, default=None, **options
    ) -> "Field":
        return cls(
            tuple(FieldSource(path, parsed_as, **options) for path in paths), default
        )

    def otherwise(self, fallback: "Field") -> "Field":
        return Field(self.spellings + fallback.spellings, self.default)


def integer(*paths: str) -> Field:
    return Field.at(paths, "bigint")


def counter(*paths: str) -> Field:
    """Define an integer field that defaults to 0."""
    return Field.at(paths, "bigint", default=0)


def nonzero_integer(*paths: str) -> Field:
    return Field.at(paths, "bigint", blank=0)


def integers(*paths: str) -> Field:
    return Field.at(paths, "array<bigint>")


def flag(*paths: str) -> Field:
    return Field.at(paths, "boolean", default=False)


def text(*paths: str) -> Field:
    """Define a string field, parsed as a variant so other JSON types are not coerced to strings."""
    return Field.at(paths, "variant", convert=as_text, blank="")


def raw_json(*paths: str) -> Field:
    """Define a field holding raw JSON text, preserving key order and duplicate keys."""
    return Field.at(paths, "string")


def digits(*paths: str) -> Field:
    """Define an integer field encoded as a string."""
    return Field.at(paths, "variant", convert=_parse_digits)


def integer_or_digits(*paths: str) -> Field:
    return Field.at(paths, "variant", convert=_as_integer)


def integer_or_list(*paths: str) -> Field:
    return Field.at(paths, "variant", convert=_as_integers)


def text_or_nested_text(*paths: str, members: tuple[str, ...]) -> Field:
    """Define a string field that may be nested in an object under one of the ``members`` keys."""

    def convert(variant: Column) -> Column:
        nested = (
            F.try_variant_get(variant, f"$.{member}", "variant") for member in members
        )
        candidates = F.transform(F.array(variant, *nested), as_text)
        return F.get(F.filter(candidates, lambda x: x != ""), 0)

    return Field.at(paths, "variant", convert=convert)


def as_text(variant: Column) -> Column:
    """Return a variant's string value, or null if it holds another type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def _parse_digits(variant: Column) -> Column:
    return F.regexp_extract(as_text(variant), r"^[0-9]+\z", 0).try_cast("bigint")


def _as_integer(variant: Column) -> Column:
    number = F.when(F.schema_of_variant(variant) == "BIGINT", variant.cast("bigint"))
    return number.otherwise(_parse_digits(variant))


def _as_integers(variant: Column) -> Column:
    schema = F.schema_of_variant(variant)
    singleton = F.when(schema == "BIGINT", F.array(variant.cast("bigint")))
    return singleton.when(
        schema.isin("ARRAY<BIGINT>", "ARRAY<VOID>"), variant.cast("array<bigint>")
    )
