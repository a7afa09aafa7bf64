"""Session-level helpers: shared storage, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table a join may broadcast: at most this many rows and about this many bytes, the
# bytes estimated from the counted rows and the schema (see :func:`estimated_row_bytes`).
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Tables are stored with this codec: about a quarter smaller than Spark's default.
PARQUET_CODEC = "zstd"

# Bytes assumed per value of a type when sizing a broadcast; text is taken generously.
_VALUE_BYTES = {"string": 64, "binary": 64, "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names for this session.

    Raises when none is configured: jobs write lineage cuts and their working
    tables there, and a machine-local fallback would not survive the loss of
    an executor on a cluster.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (a shared folder) for this session"
        )
    return found.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/rigpulse/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage with a reliable checkpoint.

    Used where a result is read by several later steps that must see the
    same rows (keys, ids), and before a table is overwritten from its own
    contents.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute a wide frame once into a Parquet table in the shared checkpoint folder and read it back.

    Same purpose as :func:`materialize` (one computation, a lineage cut, the
    same rows for every later reader), for frames as large as the data:
    Parquet is columnar and compressed, so the copy is far smaller than a
    row checkpoint and later steps read only the columns they use.
    """
    spark = df.sparkSession
    path = f"{work_root(spark, name)}/data"
    df.write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
    return spark.read.parquet(path)


def _value_bytes(dt: T.DataType) -> int:
    if isinstance(dt, T.StructType):
        return sum(_value_bytes(f.dataType) for f in dt.fields) + 8
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return 256
    return _VALUE_BYTES.get(dt.typeName(), 8)


def estimated_row_bytes(schema: T.StructType) -> int:
    """A generous estimate of one row's in-memory size, from its column types (nested types included)."""
    return _value_bytes(schema) + 16


def _counted_size(df: DataFrame) -> tuple[int, int]:
    """Rows and estimated bytes of a frame; elements of array columns are counted, as nothing else bounds them."""
    arrays = {f.name: _value_bytes(f.dataType.elementType) for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)}
    if not arrays:
        n = df.count()
        return n, n * estimated_row_bytes(df.schema)
    elements = [F.coalesce(F.sum(F.greatest(F.size(df[c]), F.lit(0))), F.lit(0)) for c in arrays]
    n, *sums = df.agg(F.count("*"), *elements).first()
    return n, n * estimated_row_bytes(df.schema) + sum(s * b for s, b in zip(sums, arrays.values()))


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if its counted size is within both limits.

    The caller passes a materialized frame, so counting it is cheap; the
    byte size is the count times :func:`estimated_row_bytes`, and more where
    array columns have many elements. Above either
    limit the frame is returned unmarked and Spark picks a shuffled join,
    with adaptive execution splitting skewed partitions.
    """
    n, n_bytes = _counted_size(df)
    fits = n <= limit and n_bytes <= byte_limit
    return F.broadcast(df) if fits else df
