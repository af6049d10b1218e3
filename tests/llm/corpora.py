"""Small synthetic test corpora, including deliberate edge cases."""

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, added to the input to test for name collisions.
CONFLICTING_COLUMN_NAMES = """row key _key _record _finding _slice _base _row _sums _tail size count words lines
    host domain kept score shard slot point tie rank node shingles bytes origin piece doc use
    position weight target n_words n_hit n_bytes log_weights n_removed_lines""".split()

_SYLLABLES = "ka lo mi ne su tra vel ón ßu 語".split()


def generate_text(rng: Random, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(random_words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build (id, text, source) rows with nulls, empty and long texts, and duplicate rows and IDs."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 90)
    null_id_text = generate_text(rng, 70)
    texts = [
        None,
        "",
        " \t\n\x0b\r",
        "one",
        "Two WORDS",
        "two words\x00 É 😀",
        "x" * 3000,
    ]
    rows = [
        (first_id + n, text, "odd")
        for n, text in enumerate([*texts, generate_text(rng, 30_000)])
    ]
    rows += [(first_id + 20, duplicate_text, "odd")] * 2
    rows += [
        (first_id + 21, generate_text(rng, 60), None),
        (first_id + 21, generate_text(rng, 61), ""),
    ]
    return [
        *rows,
        (None, null_id_text, "odd"),
        (None, null_id_text, None),
        (None, None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a documents table from (id, text, source) rows, with conflicting columns by default."""
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))
    lang = F.get(F.lit(["en", "fr", "de"]), (F.col("doc_id") % 4).cast("int")).alias(
        "lang"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    docs = docs.select("doc_id", "text", lang, "source", n_chars)
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES if clashing else (), F.lit("extra"))
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
