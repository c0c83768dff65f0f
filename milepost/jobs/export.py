"""Clean CSV exports while preserving extra columns that are not in the known schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.functions.csv_text import (
    resolve_common_type,
    ascii_lower,
    infer_type_index,
    cast_field,
)
from milepost.functions.names import literal, quoted
from milepost.jobs.publish import MASTER, ML_READY
from milepost.operators.cleaning import clean
from milepost.operators.features import select_training_columns, with_time_features
from milepost.operators.ingest import parse_laid_out, with_layout
from milepost.operators.profiling import describe
from milepost.schema import KEPT_COLUMNS, MASTER_COLUMNS, MASTER_SCHEMA
from milepost.sources.csv_datasets import read_csv, write_csv
from milepost.sources.landing import (
    current_versions,
    with_line_numbers,
    read_blocks,
    report_hidden_files,
)
from milepost.sources.run_log import recorded_run
from milepost.sources.workspace import scratch_space


@dataclass(frozen=True)
class ExtraColumn:
    """A column outside the known schema: its ASCII-lowercased header (``key``), output ``name`` and ``type``."""

    key: str
    name: str
    type: str


def clean_export(
    spark: SparkSession, csv_path: str, output_dir: str
) -> list[ExtraColumn]:
    """Rebuild the master and training datasets from a CSV file or landing directory, and log the run status.

    Lines are validated as in the batch job. Extra columns follow the known ones, each with the most specific type
    matching all its values. They are null for files that lack them, are never imputed and count towards deduplication.
    """
    with recorded_run(spark, "export", output_dir) as run, scratch_space(
        spark
    ) as scratch:
        text_df, blocks_df = read_blocks(spark, csv_path, scratch, current_versions)
        report_hidden_files(run, csv_path)
        layouts_df = with_layout(blocks_df)
        parsed_df = parse_laid_out(
            with_line_numbers(text_df, layouts_df).withColumnRenamed(
                "file", "upload_id"
            )
        )
        extras_expr = f"map_from_arrays(transform(extras.name, name -> {ascii_lower('name')}), extras.value) AS extras"
        records_df = scratch.table(
            parsed_df.filter("reason IS NULL").selectExpr(*KEPT_COLUMNS, extras_expr)
        )

        extras = _infer_extra_columns(layouts_df, records_df)
        cast_exprs = [
            cast_field(f"extras[{literal(extra.key)}]", extra.type) for extra in extras
        ]
        # Use numbered aliases until the final rename to avoid collisions with columns used by intermediate steps.
        aliases = [f"extra_{index}" for index in range(len(extras))]
        typed_df = records_df.selectExpr(*KEPT_COLUMNS, *cast_exprs).toDF(
            *KEPT_COLUMNS, *aliases
        )
        cleaned_df = with_time_features(clean(typed_df))
        staged_df, run.details["clean_rows"] = scratch.counted_table(
            cleaned_df.select(*MASTER_COLUMNS, *aliases)
        )

        master_df = staged_df.toDF(*MASTER_COLUMNS, *(extra.name for extra in extras))
        describe(master_df, "Master data", run.details["clean_rows"])
        datasets = {MASTER: master_df, ML_READY: select_training_columns(master_df)}
        map_concurrently(
            spark,
            lambda name: write_csv(datasets[name], f"{output_dir}/{name}"),
            datasets,
        )
    return extras


def read_exported_master(
    spark: SparkSession, output_dir: str, extras: Sequence[ExtraColumn]
) -> DataFrame:
    """Read the master dataset written by ``clean_export``, including the extra columns it returned."""
    schema = ", ".join(
        [MASTER_SCHEMA, *(f"{quoted(extra.name)} {extra.type}" for extra in extras)]
    )
    return read_csv(spark, f"{output_dir}/{MASTER}", schema)


def unpivot_extra_columns(
    master_df: DataFrame, extras: Sequence[ExtraColumn]
) -> DataFrame:
    """Unpivot extra columns to a fixed schema: one row per non-null extra value, and at least one per master row."""

    def build_entry(extra: ExtraColumn) -> str:
        def column_or_null(*types: str) -> str:
            return quoted(extra.name) if extra.type in types else "NULL"

        fields = f"double({column_or_null('int', 'double', 'boolean')}), {column_or_null('timestamp_ntz')}, {column_or_null('string')}"
        struct_expr = f"struct({literal(extra.key)}, '{extra.type.removesuffix('_ntz')}', {fields})"
        return f"if({quoted(extra.name)} IS NULL, NULL, cast({struct_expr} AS {entry_type}))"

    entry_type = "struct<extra_name string, extra_type string, extra_number double, extra_time timestamp_ntz, extra_text string>"
    entries = ", ".join([*map(build_entry, extras), f"cast(NULL AS {entry_type})"])
    return master_df.selectExpr(
        *MASTER_COLUMNS, f"inline_outer(array_compact(array({entries})))"
    )


def _infer_extra_columns(
    layouts_df: DataFrame, records_df: DataFrame
) -> list[ExtraColumn]:
    """Infer the extra columns of the valid files. Empty or conflicting names get an ``_extra`` suffix."""
    names_df = layouts_df.filter("width IS NOT NULL").selectExpr(
        "explode(unknown.name) AS name"
    )
    fields_df = records_df.selectExpr("explode(extras)").filter("value != ''")
    types_df = fields_df.withColumn("kind", F.expr(infer_type_index("value")))
    combined_df = names_df.withColumn("key", F.expr(ascii_lower("name"))).unionByName(
        types_df, allowMissingColumns=True
    )
    inferred_df = combined_df.groupBy("key").agg(
        F.min("name"), F.expr(resolve_common_type("min(kind)", "max(kind)"))
    )

    extras, used_names = [], {"", *MASTER_COLUMNS}
    for key, name, type_name in sorted(inferred_df.collect()):
        while name.casefold() in used_names:
            name += "_extra"
        used_names.add(name.casefold())
        extras.append(ExtraColumn(key, name, type_name))
    return extras
