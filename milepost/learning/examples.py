"""Feature definitions, label filtering and the train/holdout split for the severity models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.missing import finite_or_null
from milepost.schema import COLUMN_TYPES, ML_READY_COLUMNS, SEVERITIES

FEATURES = tuple(name for name in ML_READY_COLUMNS if name != "severity")
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if COLUMN_TYPES[name] == "string"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Hold out entire days so that near-duplicates of an incident rarely leak across the split.
HOLDOUT_DAYS = (5, 10, 15, 20, 25, 30)


def has_valid_severity() -> Column:
    """Return a predicate matching severities from 1 to 4."""
    return F.col("severity").isin(*SEVERITIES)


def is_holdout() -> Column:
    """Return a predicate matching incidents that started on one of the ``HOLDOUT_DAYS`` of the month."""
    return F.dayofmonth("start_time").isin(*HOLDOUT_DAYS)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a valid severity label."""
    return df.filter(has_valid_severity())


def split_by_day(master_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets. Both filters are pushed down past deduplication to the scan."""
    labelled_df = filter_labelled(master_df)
    return labelled_df.filter(~is_holdout()), labelled_df.filter(is_holdout())


def as_number(name: str) -> str:
    """Return SQL that casts a numeric or boolean feature to double, mapping false, null, NaN and infinities to 0."""
    return f"coalesce({finite_or_null(name) if COLUMN_TYPES[name] == 'double' else f'double({name})'}, 0)"


def compute_class_balance(master_df: DataFrame) -> DataFrame:
    """Compute each severity's row count and share, plus balanced class weights for severities 1 to 4."""
    counts_df = master_df.groupBy("severity").agg(F.count("*").alias("row_count"))
    row_count = F.col("row_count")
    totals_agg = F.struct(
        F.sum(row_count).alias("rows"),
        F.avg(F.when(has_valid_severity(), row_count)).alias("per_class"),
    )
    totals = counts_df.agg(totals_agg).scalar()
    return counts_df.withColumns(
        {
            "share": row_count / totals["rows"],
            "class_weight": F.when(
                has_valid_severity(), totals["per_class"] / row_count
            ),
        }
    )
