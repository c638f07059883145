"""Backfill a table from a large timestamped source in resumable batches."""

from __future__ import annotations

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.dates import (
    DateLike,
    date_add_part,
    date_diff_part,
    timestamp_literal,
)
from pitchcast.runtime import materialize
from pitchcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PERIODS = ("hour", "day", "week", "month", "quarter", "year")


class LoadedPeriod(NamedTuple):
    """The number of rows inserted for the period from `start` (exclusive) to `end` (inclusive)."""

    start: dt.datetime
    end: dt.datetime
    rows: int


def insert_by_period(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    time_column: str,
    start: DateLike,
    stop: DateLike | None = None,
    period: str = "week",
) -> list[LoadedPeriod]:
    """Append the source rows after the table's latest timestamp, or after `start` if it has none, period by period.

    The load ends a millisecond before `stop`, or at the current UTC time. The source is read once and written to
    one partition per period. Partitions are committed individually and in order, so an interruption leaves only
    complete periods with no gaps. Returns the non-empty periods, which are also appended to `TABLE_periods`.
    """
    if period not in PERIODS:
        raise ValueError(f"Unknown period {period!r}; choose from {', '.join(PERIODS)}")
    if table not in warehouse:
        warehouse.create(table, source.schema)
    event_time = F.col(time_column).cast("timestamp_ntz")
    watermark = timestamp_literal(
        warehouse.read(table).agg(F.max(event_time)).first()[0] or start
    )
    if stop is None:
        cutoff = timestamp_literal(dt.datetime.now(dt.UTC).replace(tzinfo=None))
    else:
        cutoff = date_add_part("millisecond", -1, timestamp_literal(stop))
    pending_rows = source.filter((event_time > watermark) & (event_time < cutoff))

    data_path = warehouse.new_path(table)
    report_path = warehouse.new_path(f"{table}_periods")
    period_rows = pending_rows.withColumn(
        "_period", _period_number(event_time, watermark, period)
    )
    period_rows.hint("rebalance", "_period").write.partitionBy("_period").parquet(
        data_path
    )
    counts = (
        warehouse.spark.read.schema(period_rows.schema)
        .parquet(data_path)
        .groupBy("_period")
        .count()
    )
    period_start, period_end = (
        date_add_part(period, F.col("_period") + offset, watermark) for offset in (0, 1)
    )
    report = materialize(
        counts.select("_period", period_start, period_end, "count").toDF(
            "_period", *LoadedPeriod._fields
        )
    )
    report.write.partitionBy("_period").parquet(report_path)
    if f"{table}_periods" not in warehouse:
        warehouse.create(f"{table}_periods", report.drop("_period").schema)

    loaded_periods = []
    for period_idx, *period_fields in sorted(report.collect()):
        with warehouse.transaction():
            warehouse.attach(table, f"{data_path}/_period={period_idx}")
            warehouse.attach(f"{table}_periods", f"{report_path}/_period={period_idx}")
        loaded_periods.append(LoadedPeriod(*period_fields))
        logger.info("%s is loaded up to %s", table, loaded_periods[-1].end)
    return loaded_periods


def _period_number(event_time: Column, origin: Column, period: str) -> Column:
    """Return the zero-based period index. Periods are end-inclusive and aligned to `origin`, not the calendar."""
    period_diff = date_diff_part(period, origin, event_time)
    return F.when(
        event_time > date_add_part(period, period_diff, origin), period_diff
    ).otherwise(period_diff - 1)
