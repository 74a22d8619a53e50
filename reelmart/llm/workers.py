"""Running array code on the executors, a bounded slab of rows at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmart.sources.files import Location
from reelmart.sources.scratch import application_scratch_path

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLAB_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * SLAB_BYTES

_initialised_app_ids: set[str] = set()


def map_column(
    compute: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    column: Column,
    data_type: str,
) -> Column:
    """A column computed by ``compute``, which yields one value for each row of each slab of its task."""
    _configure_session(SparkSession.active())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return compute(_split_batches(batches))

    run.__name__ = compute.__name__
    return arrow_udf(run, data_type)(column)


def map_rows(
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    rows: DataFrame,
    schema: str,
) -> DataFrame:
    """The rows that ``compute`` yields for the slabs of each partition."""
    _configure_session(rows.sparkSession)
    return rows.mapInArrow(lambda batches: compute(_split_batches(batches)), schema)


def arrow_type(ddl: str) -> pa.DataType:
    """The Arrow form of a Spark type, or of a schema as a struct. Parsing needs the session, so tasks cannot do it."""
    return to_arrow_type(DataType.fromDDL(ddl))


def to_record_batch(rows: list[tuple], row_type: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def decoded(slab: pa.Array) -> list[str]:
    """The texts of a slab of UTF-8 bytes. An invalid sequence becomes U+FFFD."""
    return [value.decode("utf-8", "replace") for value in slab.to_pylist()]


def _split_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Whole rows in runs of at most ``SLAB_BYTES``. A longer row is a slab of its own."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLAB_BYTES:
            yield from _split_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)]
            )
        elif len(batch):
            yield batch


def _configure_session(spark: SparkSession) -> None:
    """Keep Arrow batches small unless the session says otherwise, and send this library to the executors."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId not in _initialised_app_ids:
        archive = Location(spark, f"{application_scratch_path(spark, 'library')}.zip")
        archive.write_bytes(_zip_library())
        context.addPyFile(archive.absolute())
        _initialised_app_ids.add(context.applicationId)


def _zip_library() -> bytes:
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    return content.getvalue()
