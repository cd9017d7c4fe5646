"""Running this package's array code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelens.llm import arrays
from wagelens.sources import folders, scratch

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]

# Work on a text takes some tens of times its size, so tasks take this much at a time. A longer text goes alone.
SLICE_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    rows: DataFrame, work: Callable[..., Iterable[Columns]], schema: str, **arguments
) -> DataFrame:
    """``mapInArrow`` for a generator ``work(batches, **arguments)`` that yields the schema's columns by name."""
    ship_library(rows.sparkSession)
    large = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    fields = to_arrow_schema(StructType.fromDDL(schema), prefers_large_types=large)

    def run(batches: Batches) -> Batches:
        for columns in work(
            (batch for batch in batches if batch.num_rows), **arguments
        ):
            yield pa.record_batch(
                [_as_arrow(columns[field.name], field.type) for field in fields],
                schema=fields,
            )

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def slice_batches(
    batches: Batches, column: str = "text", n_bytes: int = SLICE_BYTES
) -> Batches:
    """Cut batches so that each holds about ``n_bytes`` of a string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for part in arrays.chunk_by_size(sizes, n_bytes):
            yield batch[part]
        pa.default_memory_pool().release_unused()


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Recut batches that are sorted by integer ``keys`` so that no group is split. Groups must be of bounded size."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        last = arrays.run_starts(*(rows[key].to_numpy() for key in keys))[-1]
        if last:
            yield rows[:last]
        held = rows[last:]
    if held is not None:
        yield held


def drop_consecutive_duplicates(batches: Batches, keys: Sequence[str]) -> Batches:
    """Drop each row whose integer ``keys`` equal those of the row before it."""
    previous = None
    for batch in batches:
        values = [batch[key].to_numpy() for key in keys]
        firsts = arrays.run_starts(*values)
        if [key[0] for key in values] == previous:
            firsts = firsts[1:]
        previous = [key[-1] for key in values]
        if len(firsts):
            yield batch.take(firsts)


def select_columns(
    batch: pa.RecordBatch, names: Iterable[str], rows: Sequence[int] | None = None
) -> Columns:
    """Columns to hand on as they are, or picked at the given rows."""
    return {
        name: (
            batch[name]
            if rows is None
            else batch[name].take(np.asarray(rows, np.int64))
        )
        for name in names
    }


def ship_library(spark: SparkSession) -> None:
    """Send the library to the executors, once per application. One that was loaded from a zip file is there already."""
    package = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{scratch.get_app_scratch_dir(spark)}/{package.name}-tasks.zip"
        folders.create_file_atomically(spark, path, content.getvalue())
        spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _as_arrow(values: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
