"""Quality profile of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigpulse.functions.numbers import is_bad_measure_text
from rigpulse.functions.timeparse import is_bad_time_text
from rigpulse.schemas import SENSORS, TIME_COLUMNS


def feed_quality_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs (NaN counts as NULL for doubles), malformed and distinct values.

    The columns become (name, value) rows, counted once for each distinct
    value, so no column's values meet in a single task and whether a value is
    malformed is tested once.
    """
    fractional = [f.name for f in raw.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    # Adding 0.0 turns -0.0 into 0.0, which equals it.
    text = {c: ((F.col(c) + F.lit(0.0)) if c in fractional else F.col(c)).cast("string") for c in raw.columns}
    cells = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in text.items()])).alias("c")
    )
    values = cells.select("c.*").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    # A column of an empty feed has a row as well.
    names = raw.sparkSession.createDataFrame([(c, None, 0) for c in raw.columns], "column_name string, value string, n bigint")
    values = values.unionByName(names)
    name, value = F.col("column_name"), F.col("value")
    missing = value.isNull() | (name.isin(fractional) & (value == "NaN"))
    bad = (name.isin(list(TIME_COLUMNS)) & is_bad_time_text("value")) | (name.isin(list(SENSORS)) & is_bad_measure_text("value"))

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        rows_where(missing).alias("nulls"),
        rows_where(bad).alias("malformed"),
        F.count("value").alias("distinct_values"),
    )
