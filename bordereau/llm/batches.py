"""Helpers for running NumPy code over a text column on the executors, in size-bounded slices of Arrow batches."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.llm.ragged import RaggedArray
from bordereau.sources.scratch import session_folder

# A task's peak memory is up to 100x this size, or 100x its longest text if that is larger.
SLICE_BYTES = 1024 * 1024

_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this library to the Python workers once per SparkContext, so it does not need to be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        zip_path = (
            session_folder(spark, "library")
            / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri())
        _shipped_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_bounds(
    sizes: np.ndarray, max_size: int = SLICE_BYTES
) -> Iterable[tuple[int, int]]:
    """Return consecutive row ranges, each with a total size below ``max_size`` when its last row is excluded."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [*np.flatnonzero(np.diff(offsets // max_size, prepend=-1)).tolist(), len(sizes)]
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield size-bounded slices of ``batches``, each paired with the bytes of its ``text`` column."""
    for batch in batches:
        for start, stop in slice_bounds(pc.binary_length(batch["text"]).to_numpy()):
            yield batch[start:stop], RaggedArray.of_bytes(batch["text"][start:stop])
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, which Spark's reused Python workers would otherwise retain between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    text: Column | str, func: Callable[[RaggedArray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a batch of texts and must return one value per text."""
    ship_package(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, texts in iter_text_slices(
            pa.record_batch({"text": batch}) for batch in batches
        ):
            yield func(texts)

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each reference to the column.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, RaggedArray], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and its texts, and return the resulting tables as one DataFrame."""
    ship_package(df.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            yield from func(batch, texts).to_batches()

    return df.withColumn("text", sanitize_text()).mapInArrow(
        process_batches, output_schema
    )
