"""Daily temperature curves compared with each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.functions.numbers import WHITE_SPACE, is_finite
from rigpulse.functions.timeparse import utc_date
from rigpulse.schemas import BRONZE_COLUMNS

GROUP = ["country", "region", "equipment_type"]


def nearest_days(curves: np.ndarray, min_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """For each day, the nearest other day and its distance; -1 where no day shares ``min_hours`` with it.

    ``curves`` has a row for each day and a column for each hour, NaN where there is no value.
    """
    known = ~np.isnan(curves)
    values = np.where(known, curves, 0.0)
    nearest, distance = np.full(len(curves), -1), np.full(len(curves), np.inf)
    for day in range(len(curves)):
        shared = known & known[day]
        hours = shared.sum(axis=1)
        squares = (np.square(values - values[day]) * shared).sum(axis=1)
        away = np.where(hours >= min_hours, np.sqrt(squares / np.maximum(hours, 1)), np.inf)
        away[day] = np.inf
        best = int(np.argmin(away))  # the first of several
        if np.isfinite(away[best]):
            nearest[day], distance[day] = best, away[best]
    return nearest, distance


def odd_days(bronze: DataFrame, min_hours: int = 12) -> DataFrame:
    """Per equipment type and region, each day's distance to the day whose temperature curve is most like its own.

    A curve is the mean temperature of each hour with readings. The distance
    is the root of the mean squared difference over the hours that both days
    have, ``min_hours`` at least. Readings are reduced to hourly means first,
    so a group holds 24 numbers for each calendar day however many readings
    there are.
    """
    rows = bronze.select(*BRONZE_COLUMNS).distinct().where(is_finite("temperature"))
    hour = F.pmod(F.floor(F.unix_seconds("timestamp") / 3600), F.lit(24)).cast("int")
    hourly = rows.groupBy(
        *[F.btrim(F.col(c), F.lit(WHITE_SPACE)).alias(c) for c in GROUP], utc_date("timestamp").alias("reading_date"), hour.alias("hour")
    ).agg(F.avg("temperature").alias("temperature"))

    def compared(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        curves = group.pivot(index="reading_date", columns="hour", values="temperature").sort_index()
        nearest, distance = nearest_days(curves.to_numpy(float), min_hours)
        found, dates = nearest >= 0, curves.index.to_numpy()
        return pd.DataFrame(
            {
                **{c: pd.Series([value] * int(found.sum()), dtype=object) for c, value in zip(GROUP, key, strict=True)},
                "reading_date": dates[found],
                "hours": curves.notna().sum(axis=1).to_numpy()[found],
                "nearest_date": dates[nearest[found]],
                "distance": distance[found],
            }
        )

    columns = "country string, region string, equipment_type string, reading_date date, hours int, nearest_date date, distance double"
    return hourly.groupBy(*GROUP).applyInPandas(compared, columns)
