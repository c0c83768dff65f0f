"""Ingestion and validation of archived CSV uploads."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.ingest import ingest, read_accepted
from milepost.operators import ingest as operators
from milepost.plans.common import COMPLETE_SQL, KEPT_SQL, read_archive
from milepost.schema import FIELDS, RAW_COLUMNS
from milepost.sources.landing import extract_version_number
from milepost.sources.replay import write_uploads_to_landing
from milepost.sources.tables import repartition_if_small, write_table
from milepost.sources.workspace import new_scratch_path, scratch_space


def _split_fields_sql(column: str) -> str:
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    return f"""CASE WHEN regexp_full_match({column} || ',', '(?:(?:{field_pattern}),)+') THEN [
        if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all({column} || ',', '({field_pattern}),', 1)
    ] END"""


def _headers_sql(kept_flags: tuple[bool, ...]) -> str:
    return str([field.header.lower() for field in FIELDS if field.kept in kept_flags])


_DUCKDB_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}
_KNOWN_FIELD_VALUES = ", ".join(
    str((field.header.lower(), field.name, field.type)) for field in FIELDS
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast(any_value(text) FILTER (name = '{field.name}') AS {_DUCKDB_TYPES.get(field.type, field.type)})"
    f" AS {field.name}"
    for field in FIELDS
)

# Defines the CTEs `heads` (one row per upload), `cells` (per field of a well-formed line) and `judged` (per non-empty line).
PARSING_CTES = rf"""
known(key, name, type) AS (VALUES {_KNOWN_FIELD_VALUES}),
unmarked AS (SELECT * REPLACE (nullif(regexp_replace(header, '^\x{{FEFF}}', ''), '') AS header) FROM uploads),
named AS (SELECT *, coalesce({_split_fields_sql("header")}, []) AS names FROM unmarked),
keyed AS (
    SELECT *, [translate(n, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR n IN names] AS keys
    FROM named
),
heads AS (
    SELECT *, list_has_all(keys, {_headers_sql((True,))}) AND list_unique(keys) = len(keys) AS usable FROM keyed
),
split AS (
    SELECT upload_lines.*, names, keys, {_split_fields_sql("line")} AS fields
    FROM upload_lines LEFT JOIN (SELECT * FROM heads WHERE usable) USING (upload_id)
    WHERE line != ''
),
texts AS (
    SELECT upload_id, line_no, generate_subscripts(fields, 1) AS position, unnest(names) AS header_name,
        unnest(keys) AS key, nullif(unnest(fields), '') AS text
    FROM split WHERE len(fields) = len(names)
),
cells AS (
    SELECT *, CASE
        WHEN text IS NULL THEN NULL
        WHEN text SIMILAR TO '[+-]?\d+' AND try_cast(text AS INT) IS NOT NULL THEN 'int'
        WHEN text SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?|NaN' THEN 'double'
        WHEN text SIMILAR TO '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?'
            AND year(try_cast(text AS TIMESTAMP)) > 0 THEN 'timestamp_ntz'
        WHEN text SIMILAR TO '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]' THEN 'boolean'
        ELSE 'string' END AS form
    FROM texts LEFT JOIN known USING (key)
),
records AS (
    SELECT upload_id, line_no, true AS shaped, {_TYPED_COLUMNS},
        arg_min(name, position) FILTER (type NOT IN ('string', form) AND (type, form) != ('double', 'int'))
            AS bad_column,
        list(header_name || '=' || coalesce(text, '') ORDER BY position) FILTER (name IS NULL) AS extras
    FROM cells GROUP BY upload_id, line_no
),
judged AS (
    SELECT * EXCLUDE (names, keys, fields, shaped),
        CASE WHEN names IS NULL THEN 'header' WHEN shaped IS NULL THEN 'shape' WHEN bad_column IS NOT NULL THEN 'value'
        END AS reason
    FROM split LEFT JOIN records USING (upload_id, line_no)
)"""


def _read_for_parsing(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    uploads, lines = read_archive(spark, data_dir)
    return uploads, repartition_if_small(lines)


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived uploads as CSV files and ingest them into one typed table, allowing for varying headers."""
    table_dir = f"{output_dir or new_scratch_path(spark, 'ingest')}/ingested"
    with scratch_space(spark) as landing:
        write_uploads_to_landing(*read_archive(spark, data_dir), landing.folder)
        ingest(spark, landing.folder, table_dir)
    return (
        read_accepted(spark, table_dir)
        .withColumn("file", extract_version_number())
        .withColumnRenamed("file", "upload_id")
    )


CSV_INGEST_SQL = f"WITH {PARSING_CTES} SELECT upload_id, {', '.join(RAW_COLUMNS)} FROM judged WHERE reason IS NULL"


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write uploaded lines that fail parsing to a quarantine table, with the rejection reason."""
    rejected = operators.get_rejected_lines(
        operators.parse_lines(*_read_for_parsing(spark, data_dir))
    )
    return write_table(
        rejected,
        f"{output_dir or new_scratch_path(spark, 'quarantine')}/rejected_lines",
    )


CSV_REJECTED_LINES_SQL = f"""WITH {PARSING_CTES}
SELECT upload_id, line_no, reason, bad_column, line FROM judged WHERE reason IS NOT NULL"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's header with the expected header to detect schema drift."""
    uploads, _ = read_archive(spark, data_dir)
    return operators.detect_header_drift(uploads)


CSV_HEADER_CHECK_SQL = f"""WITH {PARSING_CTES}
SELECT upload_id, len(names)::INT AS column_count,
    len([h FOR h IN {_headers_sql((True,))} IF h NOT IN keys])::INT AS missing_kept,
    len([h FOR h IN {_headers_sql((False,))} IF h NOT IN keys])::INT AS missing_dropped,
    list_unique([k FOR k IN keys IF k NOT IN {_headers_sql((True, False))}])::INT AS unknown_names,
    list_unique([k FOR k IN keys IF len([o FOR o IN keys IF o = k]) > 1])::INT AS repeated_names,
    keys = {_headers_sql((True, False))} AS standard_order,
    usable
FROM heads"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types from its values, showing where an invalid value changes the inferred type."""
    return operators.infer_column_types(*_read_for_parsing(spark, data_dir))


CSV_SCHEMA_INFERENCE_SQL = f"""WITH {PARSING_CTES},
header_fields AS (
    SELECT upload_id, generate_subscripts(names, 1) AS position, unnest(names) AS header_name FROM heads WHERE usable
)
SELECT upload_id, position::INT AS position, header_name,
    CASE WHEN count(DISTINCT form) = 1 THEN replace(min(form), '_ntz', '')
        WHEN bool_and(form IN ('int', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
    count(text) AS value_count
FROM header_fields LEFT JOIN cells USING (upload_id, position, header_name)
GROUP BY upload_id, position, header_name"""


def drop_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid uploaded records with standard column names, dropping unused columns but keeping unknown ones."""
    return operators.get_standardized_records(
        operators.parse_lines(*_read_for_parsing(spark, data_dir))
    )


DROP_AND_RENAME_SQL = f"""WITH {PARSING_CTES}
SELECT upload_id, {KEPT_SQL}, array_to_string(extras, '|') AS extra_fields FROM judged WHERE reason IS NULL"""


def upload_run_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each upload independently and write its row counts or failure reason to the upload log."""
    upload_log = operators.summarize_uploads(*_read_for_parsing(spark, data_dir))
    return write_table(
        upload_log, f"{output_dir or new_scratch_path(spark, 'uploads')}/upload_log"
    )


UPLOAD_RUN_STATUS_SQL = f"""WITH {PARSING_CTES},
lines AS (SELECT upload_id, count(*) AS lines, count(reason) AS rejected FROM judged GROUP BY ALL),
kept AS (
    SELECT upload_id, count(*) AS different, count(*) FILTER ({COMPLETE_SQL}) AS complete
    FROM (SELECT DISTINCT upload_id, {KEPT_SQL}, extras FROM judged WHERE reason IS NULL) GROUP BY ALL
),
faults AS (
    SELECT *, [h FOR h IN {_headers_sql((True,))} IF h NOT IN keys] AS lacking,
        [k FOR k, i IN keys IF len([o FOR o IN keys[:i] IF o = k]) = 2] AS repeated
    FROM heads
)
SELECT upload_id, object_key, if(usable, 'SUCCESS', 'FAILED') AS status,
    CASE WHEN header IS NULL THEN 'the file has no header'
        WHEN len(names) = 0 THEN 'the quoting of the header is broken'
        WHEN len(lacking) > 0 THEN 'the header lacks ' || array_to_string(lacking, ', ')
        WHEN len(repeated) > 0 THEN 'the header repeats ' || array_to_string(repeated, ', ') END AS error,
    if(usable, coalesce(lines, 0), NULL) AS lines_read,
    if(usable, coalesce(rejected, 0), NULL) AS rejected_lines,
    if(usable, coalesce(lines - rejected - different, 0), NULL) AS duplicates_removed,
    if(usable, coalesce(complete, 0), NULL) AS clean_rows
FROM faults LEFT JOIN lines USING (upload_id) LEFT JOIN kept USING (upload_id)"""
