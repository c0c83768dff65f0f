"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from milepost.llm.queries import TABLE_SCHEMAS
from milepost.operators.shapes import create_literal_df

TEXT_SCHEMA = "doc_id bigint, text string"
# Names the operators use for intermediate and output columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "digest",
    "node",
    "group",
    "draw",
    "weight",
    "before",
    "stretch",
    "key",
    "id",
    "count",
    "line",
    "lines",
    "numbers",
    "block",
    "canonical",
    "possible",
    "first",
    "found",
    "scores",
    "graded",
    "a.b",
    "c d",
)
# Disable automatic broadcast joins and partition coalescing to mimic execution on large tables.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, with ``doc_id`` and ``text`` columns by default."""
    return create_literal_df(spark, list(rows), schema)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the literal ``mine`` for each name in ``CONFLICTING_COLUMN_NAMES`` and ``extra_names``."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)),
    )


def has_clashing_columns(row: object) -> bool:
    """Return whether a result row preserves the default columns added by ``with_conflicting_columns``."""
    return all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def generate_text(
    seed: object, num_words: int, syllables: str = "ka ne ti mo su ra le vi do pa"
) -> str:
    """Generate a deterministic sequence of synthetic words from the seed."""
    rng = random.Random(str(seed))
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the text's distinct shingles as unhashed word tuples."""
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] + component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def write_tables(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence[object]]
) -> str:
    """Write all corpus tables as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        make_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
