"""Daily weather bulletins: each station's hot readings, peak and means per UTC date.

A record counts once, however often it is delivered, and for the date of its own time,
however late it comes. Means are exact sums rounded once (``exact_means``), so a day that
is computed again gives the same bulletin to the last bit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators import readings
from keyflow.operators.exact_means import digits, is_finite, mean_of_digits
from keyflow.session import run_folder
from keyflow.sources.topics import WEATHER_TOPIC, stream_table
from keyflow.streaming.jobs import DEFAULT_TRIGGER, await_all, checkpoint_of, start_into
from keyflow.streaming.once import bitmap_state, each_record_once
from keyflow.streaming.sinks import write_batch
from keyflow.streaming.stored import StateLayout, changed_values, current_values

NAME = "daily-readings"
DAY_MICROS = 24 * 3600 * 1_000_000
MEASURES = ("temperature", "humidity")
PARTS = StateLayout(
    "day date, station string, part string, place int",
    "total bigint, peak double, special double",
)


def daily_parts(lines: DataFrame) -> DataFrame:
    """What the hot readings of a day and station add up to, in parts that add exactly.

    Part ``readings`` holds their number and peak, each measure the sum of its digits at
    every ``place``, and without a place the sum of its NaN and infinite values.
    """
    parsed = readings.parse_lines(lines, keep=["ts"]).where(F.col("reject").isNull() & readings.is_hot("celsius"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / DAY_MICROS).cast("int"))
    hot = parsed.select(
        day.alias("day"), "station", readings.to_fahrenheit("celsius").alias("temperature"), "humidity"
    )

    def part(name: str, place, total, peak=None, special=None) -> Column:
        return F.struct(
            F.lit(name).alias("part"),
            F.lit(place).cast("int").alias("place"),
            F.lit(total).cast("bigint").alias("total"),
            F.lit(peak).cast("double").alias("peak"),
            F.lit(special).cast("double").alias("special"),
        )

    def parts_of(name: str) -> Column:
        value = F.col(name)
        exact = F.transform(digits(value), lambda d: part(name, d["place"], d["digit"]))
        return F.when(is_finite(value), exact).otherwise(F.array(part(name, None, 0, special=value)))

    number = F.array(part("readings", None, 1, peak=F.col("temperature")))
    rows = hot.select("day", "station", F.inline(F.concat(number, *map(parts_of, MEASURES))))
    return rows.groupBy("day", "station", "part", "place").agg(
        F.sum("total").alias("total"), F.max("peak").alias("peak"), F.sum("special").alias("special")
    )


def bulletins(parts: DataFrame) -> DataFrame:
    """``day, station, readings, peak_f, temp_average, humidity_average`` from ``daily_parts``.

    A mean is NaN if a value is, or if there are infinities of both signs.
    """
    is_count = F.col("part") == "readings"
    sums, specials = [], []
    for name in MEASURES:
        is_digit = (F.col("part") == name) & F.col("place").isNotNull()
        sums.append(F.collect_list(F.when(is_digit, F.struct("place", "total"))).alias(name))
        specials.append(F.max(F.when(F.col("part") == name, F.col("special"))).alias(f"{name}_special"))
    days = parts.groupBy("day", "station").agg(
        F.max(F.when(is_count, F.col("total"))).alias("readings"), F.max("peak").alias("peak_f"), *sums, *specials
    )
    means = [
        F.coalesce(f"{name}_special", mean_of_digits(f"{name}.place", f"{name}.total", "readings")) for name in MEASURES
    ]
    return days.select(
        "day", "station", "readings", "peak_f", means[0].alias("temp_average"), means[1].alias("humidity_average")
    )


def start_daily_readings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Keep the parts of all days in the state store, from the topic's earliest record on."""
    lines = source if source is not None else stream_table(spark, tables_dir, WEATHER_TOPIC, max_files_per_trigger)
    parts = daily_parts(each_record_once(lines, ["ts", "value"]))
    writer = parts.writeStream.format("noop").outputMode("update")
    with bitmap_state(spark):
        return [start_into(writer, out_dir, NAME, available_now, processing_time).start()]


def current_bulletins(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bulletins of all days as of the last batch."""
    return bulletins(current_values(spark, checkpoint_of(out_dir, NAME), PARTS))


def publish_changed(spark: SparkSession, out_dir: str, since: int = 0) -> int:
    """Publish each bulletin that batches from ``since`` on have changed to ``bulletins/``.

    Returns the batch from which to publish next time; ``since`` if nothing is new.
    """
    changed = changed_values(spark, checkpoint_of(out_dir, NAME), PARTS, since)
    last = changed.agg(F.max("batch_id")).first()[0]
    if last is None:
        return since
    days = changed.select("day", "station").distinct()
    again = current_bulletins(spark, out_dir).join(days, ["day", "station"], "left_semi")
    write_batch(again, os.path.join(out_dir, "bulletins"), last)
    return last + 1


def weather_daily_bulletin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the whole weather topic, publish the bulletins of all days, and return them."""
    out_dir = run_folder(spark, "daily-bulletins")
    await_all(start_daily_readings(spark, tables_dir, out_dir))
    publish_changed(spark, out_dir)
    return current_bulletins(spark, out_dir)
