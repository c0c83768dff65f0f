"""Helpers for running NumPy and Arrow code on text columns inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from milepost.sources.workspace import new_scratch_path

# Intermediate arrays use tens of bytes per byte of text, so each batch is processed in slices of this size.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, producing one result per text.

    ``func`` receives full texts, one batch slice at a time, with nulls replaced by empty strings.
    """
    prepare_workers(spark)

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_slices(texts)]
        )

    return process_batch(sanitize_text(text))


def sanitize_text(text: Column) -> Column:
    """Make text safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each at most ``SLICE_BYTES`` excluding its first text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def prepare_workers(spark: SparkSession) -> None:
    """Set up a session's Python workers to run this subpackage.

    Limits the Arrow batch size to a few slices unless the session already configures it. Spark's default suits short
    rows; with full documents it adds on the order of a hundred megabytes of memory per worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        _distribute_package(spark)
        _contexts_with_package.add(spark.sparkContext)


def _distribute_package(spark: SparkSession) -> None:
    """Ship Milepost as a zip file in the shared directory so that executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_modules(resources.files("milepost"), "milepost"):
            archive.writestr(name, source.read_bytes())
    archive_path = f"{new_scratch_path(spark, 'code')}.zip"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(archive_path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(archive_path)


def _iter_modules(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
