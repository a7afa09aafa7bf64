"""Lake storage: feed scans, dated Parquet snapshots and partition-level merges.

Layout: ``<root>/<layer>/<table>/run_date=YYYY-MM-DD/part-*.parquet``. A
snapshot write replaces exactly one date's folder, so other dates are never
touched and a rerun for a date is idempotent. Reads of one date go straight
to its folder; reads of a whole table get partition pruning from the
``run_date=`` folder names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigpulse.schemas import STAR_TABLES
from rigpulse.session import PARQUET_CODEC


def _date_text(run_date) -> str:
    if isinstance(run_date, (dt.date, dt.datetime)):
        return run_date.strftime("%Y-%m-%d")
    return dt.date.fromisoformat(str(run_date)).isoformat()


def snapshot_path(root: str, layer: str, table: str, run_date) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}/run_date={_date_text(run_date)}"


# A CSV file with quoted line breaks is one task when it is read, so written files stay short.
CSV_FILE_ROWS = 1_000_000


def has_line_breaks(df: DataFrame) -> bool:
    """True when any text value of ``df`` holds a line break."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    found = [F.bool_or(F.col(c).rlike(r"[\r\n]")) for c in texts]
    return bool(df.agg(F.coalesce(*(F.when(b, b) for b in found), F.lit(False))).first()[0]) if found else False


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = False, **options
) -> DataFrame:
    """Read CSV files with a header row.

    With ``schema`` the files are read under it and no inference pass runs;
    without, types are inferred (one extra scan of the input).
    Quoted fields may hold commas and quotes. Where they may also hold line
    breaks, pass ``line_breaks``: each file is then read by a single task,
    while files without them are split among many.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_write(df: DataFrame, path: str, **options) -> str:
    """Write CSV files with a header; text is quoted when it needs to be.

    White space is kept, NULL and the empty string are both written as an
    empty field (so an empty string reads back as NULL), and times carry six
    fractional digits.
    """
    writer = (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def snapshot_write(df: DataFrame, root: str, layer: str, table: str, run_date) -> str:
    """Replace one date's snapshot of a table; other dates stay untouched.

    Writing an empty frame leaves an empty snapshot with the frame's schema.
    """
    path = snapshot_path(root, layer, table, run_date)
    df.write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
    return path


def snapshot_scan(spark: SparkSession, root: str, layer: str, table: str, run_date, schema: T.StructType | None = None) -> DataFrame:
    """Read one date's snapshot; a missing snapshot is an error."""
    path = snapshot_path(root, layer, table, run_date)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def merge_schema_scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Parquet folders whose column sets differ; a missing column is NULL.

    Conflicting types for one column are an error.
    """
    return spark.read.option("mergeSchema", True).parquet(*paths)


def declared_schema_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema.

    Every declared column must be stored (an error names any that is
    missing); stored columns are cast to the declared types and returned in
    declared order. Extra stored columns are ignored.
    """
    stored = spark.read.parquet(path)
    present = set(stored.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"snapshot {path} lacks declared column(s): {', '.join(missing)}")
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def star_scan(spark: SparkSession, root: str, run_date, layer: str = "gold", names=STAR_TABLES) -> dict[str, DataFrame]:
    """Open the stored gold tables of one date by name (lazy)."""
    return {name: snapshot_scan(spark, root, layer, name, run_date) for name in names}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_partitioned(df: DataFrame, path: str, partition_col: str, dynamic: bool = False) -> None:
    """Write ``df`` as a table partitioned by ``partition_col``, with few files per partition.

    Rows are rebalanced on the partition column first: with adaptive
    execution each partition value lands in as few tasks as its size allows
    (a large value is split into advisory-sized pieces, small ones are
    coalesced), so a task never writes one small file for every value it
    happens to hold. With ``dynamic`` only the partitions present in ``df``
    are replaced; Spark stages the new files and swaps the touched partition
    folders at commit, so untouched partitions are never rewritten.
    """
    writer = df.hint("rebalance", partition_col).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path, compression=PARQUET_CODEC)


def read_partitions(spark: SparkSession, path: str, partition_col: str, touched: DataFrame) -> DataFrame:
    """Rows of the table at ``path`` in the partitions whose values occur in ``touched``.

    The values, one for each touched folder and never NULL, become a literal
    filter: planning then prunes the other folders, which a join on the
    partition column does not.
    """
    values = [r[0] for r in touched.select(partition_col).distinct().collect()]
    return spark.read.parquet(path).where(F.col(partition_col).isin(values))


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    ``df`` may be computed from the table itself: new files are staged, and
    take the place of the old ones once all are written.
    """
    write_partitioned(df, path, partition_col, dynamic=True)


def utc_instants(df: DataFrame) -> DataFrame:
    """Turn zone-less timestamp columns (UTC wall-clock by convention) into instants."""
    from rigpulse.functions.timeparse import ntz_as_utc

    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    return df.withColumns({c: ntz_as_utc(c) for c in ntz}) if ntz else df
