"""Read and write portable CSV datasets that round-trip without data loss.

The files follow RFC 4180. Nulls are written as empty fields and empty strings as ``""``. Timestamps keep
microsecond precision, and strings keep leading and trailing whitespace and line breaks.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
ROWS_PER_FILE = 500_000

# Set both escape options to the quote character so the parser does not treat NUL characters as escapes.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Gzip is not splittable, but neither is multiline CSV. The fastest level compresses nearly as well as the default.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def get_read_options() -> dict[str, str | bool]:
    """Return reader options for this module's files. Reads fail if a header or value does not match the schema."""
    # The reader converts every field equal to nullValue to null, even if quoted. Using a random
    # sentinel ensures that only unquoted empty fields become null.
    return _DIALECT | {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }


def configure_csv_writer(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer with this module's CSV options and per-file row limit."""
    return writer.format("csv").options(
        maxRecordsPerFile=ROWS_PER_FILE, **_WRITE_OPTIONS
    )


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite the dataset at ``path`` in parallel, with a header per file. Write ``.csv.gz`` if ``compressed``."""
    configure_csv_writer(df.write).options(
        **(_GZIP_OPTIONS if compressed else {})
    ).save(path, mode="overwrite")


def write_single_csv(df: DataFrame, path: str, sort_columns: Sequence[Column]) -> None:
    """Overwrite the dataset at ``path`` with one sorted file. Intended for aggregates, as a single task writes it."""
    sorted_df = df.repartition(1).sortWithinPartitions(*sort_columns)
    sorted_df.write.options(maxRecordsPerFile=0, **_WRITE_OPTIONS).csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Recursively read a dataset written by this module, using the given schema."""
    return (
        spark.read.schema(schema)
        .options(recursiveFileLookup=True, **get_read_options())
        .csv(path)
    )
