"""Helpers for running NumPy code over Spark partitions in size-bounded chunks of text."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.arrays import changes
from duebook.sinks.scratch import create_scratch_folder

ColumnBatch = Mapping[str, object]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
# Sized so that the arrays built from a chunk fit in the CPU cache. A longer text gets its own chunk.
CHUNK_BYTES = 200_000

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_sessions = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    with _prepare_lock:
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if spark.sparkContext not in _prepared_sessions and _PACKAGE_DIR.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                    archive.writestr(
                        module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            scratch_dir = create_scratch_folder(spark)
            scratch_dir.write_bytes(f"{scratch_dir.name}.zip", zip_buffer.getvalue())
            spark.sparkContext.addPyFile((scratch_dir / f"{scratch_dir.name}.zip").path)
            _prepared_sessions.add(spark.sparkContext)


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    starts = np.flatnonzero(changes(cumulative_bytes // CHUNK_BYTES)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield a partition's rows in small chunks, each paired with its decoded ``text`` column."""
    for batch in batches:
        for chunk in _iter_chunk_slices(batch["text"]):
            yield batch[chunk], decode_texts(batch["text"][chunk])


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` so that no key spans two batches. The caller must bound the rows per key."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings from column name to array or list."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch, list[str]], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and its decoded texts, producing any number of output rows."""
    return map_partitions(
        df,
        lambda batches: (func(*chunk) for chunk in iter_text_chunks(batches)),
        schema,
    )


def with_text_columns(
    docs: DataFrame, func: Callable[[list[str]], ColumnBatch], schema: str
) -> DataFrame:
    """Add or replace the columns that ``func`` computes from ``text``, without a shuffle."""
    prepare_workers(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        struct_arrays = [
            _to_record_batch(
                func(decode_texts(texts[chunk])), arrow_schema
            ).to_struct_array()
            for chunk in _iter_chunk_slices(texts)
        ]
        return pa.chunked_array(struct_arrays, pa.struct(arrow_schema)).combine_chunks()

    result: Column = compute_columns(F.col("text").cast("string"))
    return docs.withColumns({name: result[name] for name in spark_schema.names})
