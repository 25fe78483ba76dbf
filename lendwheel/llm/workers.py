"""Helpers for running vectorised Python on executors over size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lendwheel
from lendwheel.llm.arrays import text_batch_slices
from lendwheel.storage.filesystem import Location, join_path
from lendwheel.storage.scratch import create_scratch_dir

# Intermediate arrays use tens of bytes of memory per byte of input text.
BATCH_BYTES = 2**20
# Spark and the Python worker each hold several copies of an in-flight batch (64 MB by default).
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 * 2**20
_ARCHIVE_NAME = "lendwheel-library.zip"
_ARCHIVE_UPLOAD_LOCK = threading.Lock()

type Columns = Mapping[str, object]
type Batches = Iterator[pa.RecordBatch]


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    with _ARCHIVE_UPLOAD_LOCK:
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            archive_path = join_path(
                create_scratch_dir(spark, "library"), _ARCHIVE_NAME
            )
            Location(spark, archive_path).write(_build_library_archive())
            spark.sparkContext.addPyFile(archive_path)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema_ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl`` for each row.

    ``func`` takes one Arrow array per argument and returns the output columns by name. The first
    array must be string or binary and is limited to ``max_bytes``, except for a single larger value.
    """
    prepare_session(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_batch_slices(columns[0], max_bytes):
                result = func(*(column[row_slice] for column in columns))
                yield _to_record_batch(result, arrow_schema).to_struct_array()
        release_memory()

    return F.arrow_udf(apply, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Map each partition's Arrow batches to any number of rows matching ``schema_ddl``."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Batches) -> Batches:
        for result in func(batches):
            yield _to_record_batch(result, arrow_schema)
        release_memory()

    return df.mapInArrow(apply, schema)


def release_memory() -> None:
    """Release unused memory from Arrow's pool so that NumPy and Python can reuse it."""
    pa.default_memory_pool().release_unused()


def limit_batch_bytes(
    batches: Batches, column: str, max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, or a single row."""
    for batch in batches:
        for row_slice in text_batch_slices(batch[column], max_bytes):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by a non-null integer ``key`` so that no group spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _build_library_archive() -> bytes:
    package_dir = Path(lendwheel.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
