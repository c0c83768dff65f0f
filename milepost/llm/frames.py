"""DataFrame helpers shared by the corpus operators: column passthrough, materialisation and running totals."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.sources.workspace import ScratchSpace, new_scratch_path, scratch_space

# A duplicate graph is contracted in parallel down to this many edges, which a single task can process in 100 MB.
TASK_EDGES = 1_000_000
# Rows with the same sort key in a running total are distributed across tasks in chunks of this size.
TIED_ROWS = 50_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def wrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add the named columns, nesting all input columns in a ``row`` struct to avoid clashes with working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_row(wrapped_df: DataFrame, output_columns: dict[str, Column]) -> DataFrame:
    """Restore the input columns from the ``row`` struct and add ``output_columns``, replacing any of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in output_columns.items()
    }
    return wrapped_df.select(*columns.values())


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document join and sort key: the id with nulls last, then a text hash to disambiguate duplicate ids."""
    doc_id = F.col(id_column)
    text = F.col(text_column)
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns. The collision probability is about 1e-15 for a trillion distinct values."""
    return F.struct(
        F.xxhash64(F.lit(0), *columns).alias("high"),
        F.xxhash64(F.lit(1), *columns).alias("low"),
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise the rows as a new table in the shared directory. It is not deleted, as results read it lazily."""
    return ScratchSpace(
        rows.sparkSession, new_scratch_path(rows.sparkSession, purpose)
    ).table(rows)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space in which each step's shuffle files are deleted as soon as its table is written.

    Spark otherwise keeps them until a later garbage collection, so a job would need disk for all its steps at once.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_space(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


class RunningTotals:
    """Distributed cumulative sums of ``weight`` per ``group``, ordered by the 64-bit hash ``draw``.

    To avoid processing a whole group in one task, it is split into range buckets (``stretch``) by the hash's leading
    bits. Only bucket totals are accumulated per group, and rows are sorted within each bucket, so the sums do not
    depend on the number of buckets. Buckets heavily skewed by duplicate hashes are split further. Without skew the
    input is read twice, or more often if that is cheaper than materialising the totals.
    """

    def __init__(self, rows: DataFrame, is_cheap_to_read: bool = False) -> None:
        bits = (
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
            + 1
        )
        self._rows = rows.withColumn(
            "stretch",
            F.struct("group", F.shiftright("draw", 64 - bits).alias("number")),
        )
        totals = _aggregate_bucket_totals(self._rows)
        self._totals = totals if is_cheap_to_read else stored(totals, "totals")

        expected_size = (
            F.sum("size").over(Window.partitionBy("stretch.group")) / 2**bits
        )
        skewed_buckets = self._totals.withColumn("share", expected_size).filter(
            f"size > 2 * share + {TIED_ROWS}"
        )
        if not skewed_buckets.isEmpty():
            self._rows = _split_skewed_buckets(self._rows)
            self._totals = stored(_aggregate_bucket_totals(self._rows), "totals")

    def per_group(self) -> DataFrame:
        """Return the ``total`` weight of each ``group``, treating null as its own group."""
        return self._totals.groupBy(F.col("stretch.group").alias("group")).agg(
            F.sum("total").alias("total")
        )

    def per_row(self, *tie_breakers: str) -> DataFrame:
        """Return the rows with a ``before`` column holding the total weight of the preceding rows in their group."""
        group_window = Window.partitionBy("stretch.group").orderBy("stretch")
        offsets = self._totals.select(
            "stretch",
            (F.sum("total").over(group_window) - F.col("total")).alias("before"),
        )
        bucket_window = Window.partitionBy("stretch").orderBy("draw", *tie_breakers)
        cumsum = F.sum("weight").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        result = self._rows.join(offsets, "stretch").withColumn(
            "before", F.col("before") + cumsum - F.col("weight")
        )
        return result.drop("stretch")


def _aggregate_bucket_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("stretch").agg(
        F.sum("weight").alias("total"), F.count("*").alias("size")
    )


def _split_skewed_buckets(rows: DataFrame) -> DataFrame:
    """Split buckets at each hot ``draw`` key and salt the rows with that key, preserving the sort order.

    Tied rows can only be salted by position, so they are materialised to keep their salts stable across later reads.
    """
    hot_key_counts = (
        rows.groupBy("stretch", "draw").count().filter(F.col("count") > TIED_ROWS)
    )
    hot_keys = stored(
        hot_key_counts.groupBy("stretch").agg(F.collect_list("draw").alias("crowds")),
        "crowds",
    )
    joined = rows.join(hot_keys, "stretch", "left")
    is_hot = F.expr("array_contains(crowds, draw) IS TRUE")
    num_prior_hot_keys = F.expr(
        "coalesce(array_size(filter(crowds, crowd -> crowd < draw)), 0)"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        sub_bucket = (
            F.col("stretch")
            .withField("crowds_ahead", num_prior_hot_keys)
            .withField("lot", F.expr(salt_expr))
        )
        return df.withColumn("stretch", sub_bucket).drop("crowds")

    hot_rows = stored(
        add_salt(
            joined.filter(is_hot), f"monotonically_increasing_id() div {TIED_ROWS}"
        ),
        "tied-rows",
    )
    return add_salt(joined.filter(~is_hot), "-1L").unionByName(hot_rows)
