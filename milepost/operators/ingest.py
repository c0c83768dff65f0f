"""Parse uploaded CSV files into typed records.

The operators take two tables: ``uploads`` with an ``upload_id`` and a ``header`` per file, and ``lines``
with ``upload_id``, ``line_no`` and ``line``. Columns are resolved from each file's own header, so files
with different layouts are read in one pass. A header is parsed once and joined to its lines; Spark
broadcasts the headers if they are small and otherwise splits the skewed join partition of a very large file.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.csv_text import (
    CHECKED_TYPES,
    resolve_common_type,
    ascii_lower,
    infer_type_index,
    split_fields,
    cast_field,
)
from milepost.functions.missing import is_missing
from milepost.operators.fingerprint import FINGERPRINT_COLUMNS, with_fingerprint
from milepost.schema import FIELDS, KEPT_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS, Field


def _sql_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, values))})"


def _header_keys_sql(fields: Iterable[Field]) -> str:
    return _sql_array(field.header.lower() for field in fields)


_KNOWN_KEYS_SQL = _header_keys_sql(FIELDS)
_KEPT_KEYS_SQL = _header_keys_sql(field for field in FIELDS if field.kept)
_DROPPED_KEYS_SQL = _header_keys_sql(field for field in FIELDS if not field.kept)


def _parse_headers(uploads: DataFrame) -> DataFrame:
    """Add each header's ``names``, their lower-case ``keys``, any missing or duplicate keys, and ``usable``."""
    without_bom = uploads.withColumn(
        "header", F.expr(r"nullif(regexp_replace(header, r'\A\x{FEFF}', ''), '')")
    )
    return (
        without_bom.selectExpr(
            "*", f"coalesce({split_fields('header')}, array()) AS names"
        )
        .selectExpr("*", f"transform(names, name -> {ascii_lower('name')}) AS keys")
        .selectExpr(
            "*",
            f"array_except({_KEPT_KEYS_SQL}, keys) AS lacking",
            "array_distinct(filter(keys, (key, index) -> array_position(keys, key) <= index)) AS repeated",
        )
        .selectExpr(
            "*", _pushdown_barrier("size(lacking) + size(repeated) = 0 AS usable")
        )
    )


def _pushdown_barrier(*columns: str) -> str:
    """Return SQL that wraps the columns in a one-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would
    re-split a line for each field that the filter references. Filters are not pushed through a generator.
    It also hides partitioning from the planner: grouping by an ``upload_id`` that has passed through it
    gets its own shuffle, which lets Spark split the skewed upstream join of a very large file.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def detect_header_drift(uploads: DataFrame) -> DataFrame:
    """Report how each upload's header differs from the standard header, and whether the upload can be parsed."""
    return _parse_headers(uploads).selectExpr(
        "upload_id",
        "size(names) AS column_count",
        "size(lacking) AS missing_kept",
        f"size(array_except({_DROPPED_KEYS_SQL}, keys)) AS missing_dropped",
        f"size(array_except(keys, {_KNOWN_KEYS_SQL})) AS unknown_names",
        "size(repeated) AS repeated_names",
        f"keys = {_KNOWN_KEYS_SQL} AS standard_order",
        "usable",
    )


def with_layout(uploads: DataFrame) -> DataFrame:
    """Replace each ``header`` with the layout metadata needed for parsing.

    ``width`` is the column count, or null if the upload is unusable. ``places`` holds the positions of the
    46 known columns (-1 if absent), and ``unknown`` holds the names and positions of the others.
    """
    position_lambda = "key -> int(array_position(keys, key)) - 1"
    unknown_positions = (
        f"transform(array_except(keys, {_KNOWN_KEYS_SQL}), {position_lambda})"
    )
    return _parse_headers(uploads).selectExpr(
        *(column for column in uploads.columns if column != "header"),
        "if(usable, size(names), NULL) AS width",
        f"transform({_KNOWN_KEYS_SQL}, {position_lambda}) AS places",
        f"transform({unknown_positions}, place -> struct(names[place] AS name, place)) AS unknown",
    )


def parse_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into a row with the 46 typed columns and a validation result.

    ``reason`` is null for an accepted line. Otherwise it is ``header`` (the upload is missing or unusable),
    ``shape`` (malformed quoting or wrong field count) or ``value``, in which case ``bad_column`` names
    the leftmost field that failed to cast. ``extras`` holds the names and values of unknown columns.
    """
    return parse_laid_out(
        lines.join(
            with_layout(uploads.select("upload_id", "header")), "upload_id", "left"
        )
    )


def parse_laid_out(lines: DataFrame) -> DataFrame:
    """Parse lines that are already joined to their upload's layout. See ``parse_lines`` for the output."""
    tokenized = lines.filter("line != ''").selectExpr(
        "*", f"if(width IS NULL, NULL, {split_fields('line')}) AS fields"
    )

    value_exprs, invalid_positions = [], []
    for index, field in enumerate(FIELDS):
        position = f"get(places, {index})"
        raw_value = f"get(fields, {position})"
        typed_value = cast_field(raw_value, field.type)
        value_exprs.append(f"{typed_value} AS {field.name}")
        if field.type in CHECKED_TYPES:
            invalid_positions.append(
                f"if({typed_value} IS NULL AND {raw_value} != '', {position}, NULL)"
            )

    # The lambda keeps this projection out of whole-stage code generation, which would put all 46
    # casts into one method too long for the JVM to compile.
    typed = tokenized.selectExpr(
        "*",
        *value_exprs,
        f"least({', '.join(invalid_positions)}) AS bad_place",
        "transform(unknown, item -> struct(item.name AS name, get(fields, item.place) AS value)) AS extras",
    )
    reason = """CASE
        WHEN width IS NULL THEN 'header'
        WHEN NOT array_size(fields) <=> width THEN 'shape'
        WHEN bad_place IS NOT NULL THEN 'value'
    END"""
    invalid_column = (
        f"get({_sql_array(RAW_COLUMNS)}, int(array_position(places, bad_place)) - 1)"
    )
    validation_exprs = (
        f"{reason} AS reason",
        f"if({reason} = 'value', {invalid_column}, NULL) AS bad_column",
    )
    return typed.selectExpr(
        _pushdown_barrier("upload_id", "line_no", "line", *validation_exprs, "extras"),
        *RAW_COLUMNS,
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with the rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "upload_id", "line_no", "reason", "bad_column", "line"
    )


def get_standardized_records(parsed: DataFrame) -> DataFrame:
    """Return the kept columns of accepted lines, with any unknown columns as ``name=value|name=value``."""
    extras_expr = "array_join(transform(extras, extra -> concat(extra.name, '=', extra.value)), '|')"
    return parsed.filter("reason IS NULL").selectExpr(
        "upload_id", *KEPT_COLUMNS, f"nullif({extras_expr}, '') AS extra_fields"
    )


def infer_column_types(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each usable upload."""
    usable_uploads = _parse_headers(uploads).filter("usable")
    tokenized = lines.join(
        usable_uploads.selectExpr("upload_id", "size(names) AS width"), "upload_id"
    ).selectExpr(
        "width", _pushdown_barrier("upload_id", f"{split_fields('line')} AS fields")
    )
    values = tokenized.filter("array_size(fields) = width").selectExpr(
        "upload_id", "posexplode(fields) AS (place, text)"
    )
    value_types = values.filter("text != ''").withColumn(
        "kind", F.expr(infer_type_index("text"))
    )
    type_stats = value_types.groupBy("upload_id", "place").agg(
        F.count("*").alias("seen"),
        F.min("kind").alias("narrowest"),
        F.max("kind").alias("widest"),
    )

    columns = usable_uploads.selectExpr(
        "upload_id", "posexplode(names) AS (place, header_name)"
    )
    return columns.join(type_stats, ["upload_id", "place"], "left").selectExpr(
        "upload_id",
        "place + 1 AS position",
        "header_name",
        f"replace({resolve_common_type('narrowest', 'widest')}, '_ntz') AS inferred_type",
        "coalesce(seen, 0) AS value_count",
    )


def summarize_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the row counts from cleaning each upload independently, or the reason it cannot be parsed.

    All uploads are cleaned in one job. The shuffle is keyed by upload and row, so a large file causes no skew.
    """
    checks = {
        "accepted": F.col("reason").isNull(),
        "complete": ~is_missing(*REQUIRED_COLUMNS),
    }
    parsed = with_fingerprint(parse_lines(uploads, lines)).withColumns(checks)
    record_counts = parsed.groupBy(
        "upload_id", *checks, *FINGERPRINT_COLUMNS, F.col("extras.value")
    ).count()
    metrics = {
        "lines_read": F.sum("count"),
        "rejected_lines": F.expr("sum(if(accepted, 0, count))"),
        "duplicates_removed": F.expr("sum(if(accepted, count - 1, 0))"),
        "clean_rows": F.expr("count_if(accepted AND complete)"),
    }
    upload_stats = record_counts.groupBy("upload_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )

    error_expr = """CASE
        WHEN header IS NULL THEN 'the file has no header'
        WHEN size(names) = 0 THEN 'the quoting of the header is broken'
        WHEN size(lacking) > 0 THEN concat('the header lacks ', array_join(lacking, ', '))
        WHEN size(repeated) > 0 THEN concat('the header repeats ', array_join(repeated, ', '))
    END AS error"""
    return (
        _parse_headers(uploads)
        .join(upload_stats, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "object_key",
            "if(usable, 'SUCCESS', 'FAILED') AS status",
            error_expr,
            *(f"if(usable, coalesce({name}, 0), NULL) AS {name}" for name in metrics),
        )
    )
