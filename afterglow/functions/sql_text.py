"""Column expressions for detecting, normalising and parsing the SQL that applications ran."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterglow.functions.columns import ColumnOrName, to_column

# A description must start with one of these keywords to be treated as a SQL statement.
STATEMENT_KEYWORDS = """
    SELECT INSERT UPDATE DELETE CREATE DROP ALTER TRUNCATE MERGE WITH SHOW DESCRIBE EXPLAIN USE SET
    ANALYZE GRANT REVOKE LOAD UNLOAD MSCK REFRESH CACHE UNCACHE ADD LIST RESET
""".split()

# Uppercase substrings that identify a description as a call site, like "show at App.scala:12".
CALL_SITE_MARKERS = (
    " AT ",
    ".JAVA:",
    ".SCALA:",
    ".PY:",
    "$$ANONFUN",
    "NATIVEMETHODACCESSORIMPL",
    "LAMBDA$",
)

_WHITESPACE = " \t\n\r"
_SPACE = r"[ \t\n\r]"
_WORD = "[A-Za-z0-9_]"
_QUOTED = "'[^']*+'"
_TABLE_NAME = rf"({_WORD}++\.{_WORD}++)"
_INTEGER = "-?(?:0|[1-9][0-9]*+)"

# Lowercase keyword patterns that precede a table name and determine its role in the statement.
_ROLE_KEYWORDS = {
    "write": "(?:into|overwrite)(?: table)?|update|delete from|truncate table"
    "|(?:create|replace)(?: external)? table(?: if not exists)?",
    "admin": "(?:drop|alter|analyze|refresh|repair|uncache) table(?: if exists)?"
    "|desc(?:ribe)?(?: table)?(?: extended| formatted)?|show (?:partitions|create table)",
    "read": "from|join|using|table",
}


def has_text(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains a non-whitespace character; null for null input."""
    return to_column(text).rlike(r"[^ \t\n\r]")


def looks_like_sql(description: ColumnOrName) -> Column:
    """Check whether an execution's description is SQL rather than a DataFrame call site."""
    call_site_pattern = "|".join(map(re.escape, CALL_SITE_MARKERS))
    keyword_pattern = "|".join(STATEMENT_KEYWORDS)
    uppercased = F.upper(F.btrim(description, F.lit(_WHITESPACE)))
    return uppercased.rlike(
        f"(?s)^(?=(?:{keyword_pattern}))(?!.*(?:{call_site_pattern}))"
    )


def statement(sql_text: ColumnOrName, description: ColumnOrName) -> Column:
    """Return ``sql_text`` if non-blank, else ``description`` if it looks like SQL, else null."""
    sql_text = to_column(sql_text)
    description = to_column(description)
    return F.when(has_text(sql_text), sql_text).when(
        looks_like_sql(description), description
    )


def template(text: ColumnOrName) -> Column:
    """Replace literals and lists of literals with ``?``, and normalise case and whitespace."""
    text = F.regexp_replace(text, _QUOTED, "?")
    text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    text = F.regexp_replace(text, f"(?<!{_WORD})[0-9]++(?!{_WORD})", "?")
    text = F.trim(F.regexp_replace(text, f"{_SPACE}+", " "))
    return F.regexp_replace(text, r"\?[?, ]*\?", "?")


def error_signature(message: ColumnOrName) -> Column:
    """Strip stack frames and replace quoted text, table names and numbers with ``?``."""
    message = F.regexp_replace(message, r"(?m)^(?:\t| +at ).*$", "")
    table_pattern = r"(?<![\w.])[a-z]\w*\.[a-z]\w*\b(?!\.\w)"
    mask_pattern = rf"\B{_QUOTED}|`[^`]*+`|{table_pattern}|\b\w*[0-9]\w*+"
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(message, mask_pattern, "?"), f"{_SPACE}+", " "
        )
    )


def extract_plan_operators(plan: ColumnOrName) -> Column:
    """Extract the distinct operators, like ``SortMergeJoin``, from a physical plan's trees."""
    node_pattern = r"(?m)(?:^[ :]*[+:]- |^== Physical Plan ==\n)(?:\*(?:\([0-9]+\))? )?([A-Z][A-Za-z]*)"
    return F.array_distinct(F.regexp_extract_all(plan, F.lit(node_pattern), 1))


def extract_insert_target(lowercase_sql: ColumnOrName) -> Column:
    """Extract the target ``database.table`` of a lowercase INSERT; empty for other statements."""
    insert_prefix = (
        f"^{_SPACE}*insert{_SPACE}+(?:into|overwrite){_SPACE}+(?:table{_SPACE}+)?"
    )
    return F.regexp_extract(lowercase_sql, insert_prefix + _TABLE_NAME, 1)


def extract_source_tables(lowercase_sql: ColumnOrName) -> Column:
    """Extract the distinct ``database.table`` names after FROM or JOIN in lowercase SQL."""
    pattern = f"(?<!{_WORD})(?:from|join){_SPACE}++(?={_TABLE_NAME})"
    return F.array_distinct(F.regexp_extract_all(lowercase_sql, F.lit(pattern), 1))


def extract_table_references(text: ColumnOrName) -> Column:
    """Extract each ``database.table`` reference as a struct of ``name`` and ``role``.

    The role is 'write', 'read', 'admin' for metadata statements like DROP, or 'bare' if no
    recognised keyword precedes the name. A bare name may be a table in a comma join or an
    alias-qualified column. Case, backticks, comments and string literals are ignored.
    """
    ignored_pattern = (
        r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|--[^\n]*+|/\*.*?\*/"""
    )
    sql = F.replace(
        F.regexp_replace(F.lower(text), ignored_pattern, " "), F.lit("`"), F.lit(" ")
    )
    sql = F.regexp_replace(F.regexp_replace(sql, r"\s+", " "), r" ?\. ?", ".")
    keywords = "|".join(_ROLE_KEYWORDS.values())
    ref_pattern = rf"(?<![\w.])(?:(?:{keywords}) )?(?:spark_catalog\.)?[a-z_]\w*+\.\w++"

    def parse_ref(ref: Column) -> Column:
        roles = (
            F.when(ref.rlike(f"^(?:{pattern}) "), role)
            for role, pattern in _ROLE_KEYWORDS.items()
        )
        name = F.substring_index(F.substring_index(ref, " ", -1), ".", -2)
        return F.struct(
            name.alias("name"), F.coalesce(*roles, F.lit("bare")).alias("role")
        )

    return F.transform(
        F.array_distinct(F.regexp_extract_all(sql, F.lit(ref_pattern), 0)), parse_ref
    )


def format_id_list(ids: ColumnOrName) -> Column:
    """Serialise an ID array to JSON for storage, like ``[2, 10]``; null becomes ``[]``."""
    joined_ids = F.concat_ws(", ", to_column(ids).cast("array<string>"))
    return F.concat(F.lit("["), joined_ids, F.lit("]"))


def parse_id_list(text: ColumnOrName) -> Column:
    """Parse a complete, non-empty JSON integer array into distinct IDs; null for any other text."""
    whitespace = f"{_SPACE}*+"
    array_pattern = rf"^{whitespace}\[{whitespace}{_INTEGER}(?:{whitespace},{whitespace}{_INTEGER})*+{whitespace}\]{whitespace}\z"
    ids = F.array_distinct(F.from_json(text, "array<bigint>"))
    return F.when(to_column(text).rlike(array_pattern), ids)
