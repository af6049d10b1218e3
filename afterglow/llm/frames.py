"""DataFrame steps that the corpus operators share."""

from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow import scratch
from afterglow.functions.columns import ColumnOrName, to_column
from afterglow.llm.words import counts_to_bounds
from afterglow.session import configured

# A key is hot if it has at least one in so many rows, so there are at most so many hot keys.
MAX_HOT_KEYS = 10_000

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def row_key(*contents: ColumnOrName) -> Column:
    """What tells a document from all but its repeated rows, even if ids are null or shared."""
    return F.struct("doc_id", F.xxhash64("text", *contents).alias("content"))


def serialize_key(key: ColumnOrName) -> Column:
    """A struct key as a string, so that a grouping and a join by it share one shuffle.

    To join structs whose fields differ in whether they may be null, Spark casts them, and then no
    longer knows that their rows are already partitioned by the key.
    """
    return to_column(key).cast("string")


def unused_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that no column of ``rows`` has."""
    name = f"_{stem}"
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """``rows`` with each field of the struct ``record`` as a column."""
    name = unused_column_name(rows, "record")
    rows = rows.withColumn(name, record)
    fields = {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    return rows.withColumns(fields).drop(name)


def join_document_results(
    docs: DataFrame, findings: DataFrame, describe: Callable[[Column], Column]
) -> DataFrame:
    """Add to ``docs`` the fields that ``describe`` makes of each one's finding, or of null.

    ``findings`` has two columns: a :func:`row_key`, each at most once, and the finding.
    """
    key = unused_column_name(docs, "key")
    finding = unused_column_name(docs, "finding")
    joined = docs.join(findings.toDF(key, finding), row_key() == F.col(key), "left")
    return with_struct_fields(joined, describe(F.col(finding))).drop(key, finding)


def checkpointed(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once and return a written copy of its result.

    Its working copies are removed when it returns, and its shuffle files after each of its
    queries. Spark would keep those until it happens to collect their plans as garbage. Its Arrow
    batches are small, since they and all that Python makes of them lie outside the heap.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = scratch.new_scratch_path(spark, step.__name__.strip("_"))
        with configured(spark, _LOW_FOOTPRINT_CONF), scratch.workspace(spark):
            result = step(rows, *args, **kwargs)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, row_count: str
) -> DataFrame:
    """Give each row the ``summary`` of its ``key``, which has that key's ``row_count``.

    The summaries of hot keys are broadcast, so only rows with other keys are shuffled. Both inputs
    are read more than once. Wrap a key that may be null in a struct.
    """
    total = summary.agg(F.sum(row_count)).first()[0] or 0
    hot = summary.filter(F.col(row_count) * MAX_HOT_KEYS >= total)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(summary, key))


def with_offsets(
    rows: DataFrame, order: Sequence[ColumnOrName], amount: ColumnOrName, name: str
) -> DataFrame:
    """Add ``name``: the sum of the whole number ``amount`` over all earlier rows in ``order``.

    Rows are sorted into even slices, over which even identical rows spread. Each slice sums its own
    rows, and only one total per slice is collected.
    """

    def sums_before(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for amounts in batches:
            sums = total + counts_to_bounds(amounts.to_numpy())
            total = sums[-1]
            yield pa.array(sums[:-1])

    amount = to_column(amount).cast("long")
    part = unused_column_name(rows, "slice")
    base = unused_column_name(rows, "base")
    in_slice = F.arrow_udf(sums_before, "long").asNondeterministic()(amount)
    sliced = scratch.materialize(
        rows.withColumn(part, F.spark_partition_id())
        .repartitionByRange(*order, part)
        .sortWithinPartitions(*order)
        .withColumns({part: F.spark_partition_id(), name: in_slice}),
        "slices",
    )
    slices, totals = (
        sliced.groupBy(part).agg(F.sum(amount)).toArrow().sort_by(part).columns
    )
    bases = pa.table({part: slices, base: counts_to_bounds(np.asarray(totals))[:-1]})
    return (
        sliced.join(F.broadcast(rows.sparkSession.createDataFrame(bases)), part)
        .withColumn(name, F.col(name) + F.col(base))
        .drop(part, base)
    )


def hash_uniform(*values: ColumnOrName) -> Column:
    """A number strictly between 0 and 1 that looks random, but is fixed by ``values``."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52
