"""Spelling variants of place names. Reports compare strings exactly, so each variant is counted separately."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.tallies import compute_partial_aggregates, volume


def find_city_spelling_variants(master: DataFrame) -> DataFrame:
    """Return every variant of cities with multiple spellings, along with the canonical spelling.

    Variants share a state and differ only in case, leading or trailing spaces or Unicode normalization form;
    matching is accent-sensitive. The canonical spelling has the most incidents, with ties broken by ascending name.
    The window runs over one row per spelling, not over incidents.
    """
    spellings = compute_partial_aggregates(
        master.filter("city IS NOT NULL"), "state", "city"
    )
    city_window = Window.partitionBy("state", F.collate(F.trim("city"), "UNICODE_CI"))
    frequency_window = city_window.orderBy(F.desc("incidents"), "city")
    variants = spellings.select(
        "state",
        "city",
        volume(),
        F.first("city").over(frequency_window).alias("usual_spelling"),
        F.sum("incidents").over(city_window).alias("city_accidents"),
    )
    return variants.filter("total_accidents < city_accidents")
