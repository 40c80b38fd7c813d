"""Weather analyzer operators: parse delimited readings and keep station means.

A reading line is ``station,celsius,humidity``. Lines are split at commas with
no quoting, trailing empty fields are dropped, exactly three fields must
remain, fields are stripped of characters at or below U+0020 and the two
measures must be JVM floating literals. Malformed lines are set aside with a
reason instead of failing the job.

Hot readings (strictly above 30 °C; NaN is never hot) are converted to
Fahrenheit and folded into cumulative per-station sums, counts and means. The
means cover hot readings only, humidity included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.formatting import json_record, report_line
from keyflow.functions.numbers import parse_jvm_double
from keyflow.functions.text import strip_controls
from keyflow.functions.times import HOUR_SECONDS, slice_start
from keyflow.operators.projection import project_once
from keyflow.operators.running import DEFAULT_BUCKET_WIDTH, running_totals

# Readings strictly above this Celsius temperature are hot.
HOT_CELSIUS = 30.0

REJECT_EMPTY = "empty"
REJECT_FIELD_COUNT = "field_count"
REJECT_BAD_NUMBER = "bad_number"
REJECT_CLASSES = (REJECT_EMPTY, REJECT_FIELD_COUNT, REJECT_BAD_NUMBER)

STATE_COLUMNS = (
    "station",
    "temp_sum",
    "temp_count",
    "temp_average",
    "humidity_sum",
    "humidity_count",
    "humidity_average",
)


def parse_lines(lines: DataFrame, keep: Sequence[str] = ("pos", "key", "value")) -> DataFrame:
    """Classify every line: the columns ``keep`` and ``station, celsius, humidity, reject``.

    ``reject`` is null for a parsed line, else the first fault class among
    ``empty``, ``field_count`` and ``bad_number``; a rejected line has null
    fields. The split and the number parsing are evaluated once per row.
    """
    value = F.col("value")
    fields = F.split(F.rtrim(value, F.lit(",")), ",", -1)
    staged = lines.select(
        *keep,
        (value.isNull() | (strip_controls(value) == F.lit(""))).alias("_empty"),
        fields.alias("_fields"),
    )
    three = F.size("_fields") == 3
    parsed = staged.select(
        *keep,
        "_empty",
        three.alias("_three"),
        F.when(three, strip_controls(F.get("_fields", 0))).alias("_station"),
        F.when(three, parse_jvm_double(strip_controls(F.get("_fields", 1)))).alias("_celsius"),
        F.when(three, parse_jvm_double(strip_controls(F.get("_fields", 2)))).alias("_humidity"),
    )
    reject = (
        F.when(F.col("_empty"), F.lit(REJECT_EMPTY))
        .when(~F.col("_three"), F.lit(REJECT_FIELD_COUNT))
        .when(F.col("_celsius").isNull() | F.col("_humidity").isNull(), F.lit(REJECT_BAD_NUMBER))
    )
    ok = reject.isNull()
    return project_once(
        parsed,
        keep,
        {
            "station": F.when(ok, F.col("_station")),
            "celsius": F.when(ok, F.col("_celsius")),
            "humidity": F.when(ok, F.col("_humidity")),
            "reject": reject,
        },
    )


def parse(lines: DataFrame) -> DataFrame:
    """Parsed readings: ``pos, key, station, celsius, humidity``."""
    return parse_lines(lines).where(F.col("reject").isNull()).select(
        "pos", "key", "station", "celsius", "humidity"
    )


def malformed(lines: DataFrame) -> DataFrame:
    """Rejected lines: ``pos, value, reject``, the raw value unchanged."""
    return parse_lines(lines).where(F.col("reject").isNotNull()).select("pos", "value", "reject")


def rejects_per_station(lines: DataFrame) -> DataFrame:
    """``station, reject, lines``: rejected lines per station field and fault class.

    The station is the first comma-separated field, stripped like a parsed
    station; it is null for an empty line. Only rejected lines count.
    """
    rejected = parse_lines(lines).where(F.col("reject").isNotNull())
    first = strip_controls(F.get(F.split(F.col("value"), ",", -1), 0))
    station = F.when(F.col("reject") != F.lit(REJECT_EMPTY), first)
    return rejected.groupBy(station.alias("station"), "reject").agg(
        F.count(F.lit(1)).alias("lines")
    )


def is_hot(celsius) -> F.Column:
    """Strictly above the threshold; NaN is not hot, +Infinity is."""
    c = F.col(celsius) if isinstance(celsius, str) else celsius
    return (c > F.lit(HOT_CELSIUS)) & ~F.isnan(c)


def to_fahrenheit(celsius) -> F.Column:
    c = F.col(celsius) if isinstance(celsius, str) else celsius
    return c * F.lit(1.8) + F.lit(32.0)


def hot_readings(readings: DataFrame) -> DataFrame:
    """Parsed readings above the threshold: ``pos, station, celsius, humidity``."""
    return readings.where(is_hot("celsius")).select("pos", "station", "celsius", "humidity")


def fahrenheit(hot: DataFrame) -> DataFrame:
    """``pos, station, temperature_f, humidity``; humidity is unchanged."""
    return hot.select(
        "pos", "station", to_fahrenheit("celsius").alias("temperature_f"), "humidity"
    )


def hot_fahrenheit(lines: DataFrame) -> DataFrame:
    """Raw lines to hot readings in Fahrenheit."""
    return fahrenheit(hot_readings(parse(lines)))


def station_means(converted: DataFrame) -> DataFrame:
    """Per-station state: sums, counts and means of Fahrenheit temperature and humidity.

    Aggregated with partial (map-side) aggregation, so a station holding a
    large share of the readings still shuffles only one row per task.
    """
    agg = converted.groupBy("station").agg(
        F.sum("temperature_f").alias("temp_sum"),
        F.count(F.lit(1)).alias("temp_count"),
        F.sum("humidity").alias("humidity_sum"),
    )
    return agg.select(
        "station",
        "temp_sum",
        "temp_count",
        (F.col("temp_sum") / F.col("temp_count")).alias("temp_average"),
        "humidity_sum",
        F.col("temp_count").alias("humidity_count"),
        (F.col("humidity_sum") / F.col("temp_count")).alias("humidity_average"),
    )


def report_lines(means: DataFrame) -> DataFrame:
    """``key, value``: the station and its report line."""
    return means.select(
        F.col("station").alias("key"),
        report_line(F.col("station"), F.col("temp_average"), F.col("humidity_average")).alias(
            "value"
        ),
    )


def station_changelog(converted: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One update per hot reading in ``pos`` order within its station.

    ``pos, station, temp_count, temp_average, humidity_average, report``.
    """
    running = running_totals(
        converted,
        keys=["station"],
        order_col="pos",
        count_name="temp_count",
        sums={"_t": F.col("temperature_f"), "_h": F.col("humidity")},
        bucket_width=bucket_width,
    )
    t_avg = F.col("_t") / F.col("temp_count")
    h_avg = F.col("_h") / F.col("temp_count")
    return running.select(
        "pos",
        "station",
        "temp_count",
        t_avg.alias("temp_average"),
        h_avg.alias("humidity_average"),
        report_line(F.col("station"), t_avg, h_avg).alias("report"),
    )


def station_changelog_from(
    saved: DataFrame, converted: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per-station updates in ``pos`` order, starting from saved station state.

    ``saved`` has the state columns (sums and counts per station); each hot
    reading's update folds it into its station's saved sums and counts, so the
    last update of a station equals the resumed state. Stations without saved
    state start from zero.
    """
    initial = saved.select(
        "station",
        F.col("temp_count"),
        F.col("temp_sum").alias("_t"),
        F.col("humidity_sum").alias("_h"),
        F.col("humidity_count").alias("_hn"),
    )
    running = running_totals(
        converted,
        keys=["station"],
        order_col="pos",
        count_name="temp_count",
        sums={"_t": F.col("temperature_f"), "_h": F.col("humidity"), "_hn": F.lit(1).cast("long")},
        bucket_width=bucket_width,
        initial=initial,
    )
    t_avg = F.col("_t") / F.col("temp_count")
    h_avg = F.col("_h") / F.col("_hn")
    return running.select(
        "pos",
        "station",
        "temp_count",
        t_avg.alias("temp_average"),
        h_avg.alias("humidity_average"),
        report_line(F.col("station"), t_avg, h_avg).alias("report"),
    )


def station_reading_counts(lines: DataFrame) -> DataFrame:
    """``station, parsed, hot, hot_share`` per station with a parsed line."""
    counts = parse(lines).groupBy("station").agg(
        F.count(F.lit(1)).alias("parsed"), F.count_if(is_hot("celsius")).alias("hot")
    )
    return counts.withColumn("hot_share", F.col("hot") / F.col("parsed"))


def stage_counts(lines: DataFrame) -> DataFrame:
    """``stage, records``: counts at each stage of the weather job.

    One scan and one parse: counts are taken per station (rejected lines form
    the null-station group; combined map-side), then rolled up, which also
    yields the number of stations with a hot reading.
    """
    classified = parse_lines(lines)
    reject = F.col("reject")
    per_station = classified.groupBy("station").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(reject == REJECT_EMPTY).alias("rejected_empty"),
        F.count_if(reject == REJECT_FIELD_COUNT).alias("rejected_field_count"),
        F.count_if(reject == REJECT_BAD_NUMBER).alias("rejected_bad_number"),
        F.count_if(reject.isNull()).alias("parsed"),
        F.count_if(reject.isNull() & is_hot("celsius")).alias("hot"),
    )
    stages = [
        "read",
        "rejected_empty",
        "rejected_field_count",
        "rejected_bad_number",
        "parsed",
        "hot",
    ]
    totals = per_station.agg(
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in stages],
        F.count_if(F.col("hot") > 0).alias("stations"),
    ).withColumn("not_hot", F.col("parsed") - F.col("hot"))
    order = [*stages, "not_hot", "stations"]
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("records")) for s in order])
    return totals.select(F.inline(rows))


def encode_readings(converted: DataFrame) -> DataFrame:
    """``pos, station, payload``: each converted reading as a JSON record."""
    return converted.select(
        "pos",
        "station",
        json_record(
            F.col("station"),
            F.col("temperature_f").alias("temperature"),
            F.col("humidity"),
        ).alias("payload"),
    )


def state_json(means: DataFrame) -> DataFrame:
    """``station, payload``: each station's state as the state store keeps it."""
    return means.select(
        "station",
        json_record(
            F.col("station"),
            F.col("temp_sum").alias("tempSum"),
            F.col("temp_count").alias("tempCount"),
            F.col("temp_average").alias("tempAverage"),
            F.col("humidity_sum").alias("humiditySum"),
            F.col("humidity_count").alias("humidityCount"),
            F.col("humidity_average").alias("humidityAverage"),
        ).alias("payload"),
    )


def hourly_readings(lines: DataFrame) -> DataFrame:
    """Hot readings per ``station, hour``: their count and Fahrenheit and humidity sums.

    The aggregate also runs on a stream.
    """
    hot = parse_lines(lines, keep=["ts"]).where(F.col("reject").isNull() & is_hot("celsius"))
    return hot.groupBy("station", slice_start(F.col("ts"), HOUR_SECONDS).alias("hour")).agg(
        F.count(F.lit(1)).alias("hot_count"),
        F.sum(to_fahrenheit("celsius")).alias("temp_sum"),
        F.sum("humidity").alias("humidity_sum"),
    )


def moving_means(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """``station, window_end, hot_count, temp_average, humidity_average`` every full hour.

    A window holds the ``hours`` hours before its end. Sums are added up anew for
    each window, so a NaN or infinite reading leaves with its hour.
    """
    ends = F.transform(
        F.sequence(F.lit(1), F.lit(hours)),
        lambda n: F.timestamp_micros(F.unix_micros("hour") + n * F.lit(HOUR_SECONDS * 1_000_000)),
    )
    windows = hourly.withColumn("window_end", F.explode(ends)).groupBy("station", "window_end")
    count = F.sum("hot_count")
    return windows.agg(
        count.alias("hot_count"),
        (F.sum("temp_sum") / count).alias("temp_average"),
        (F.sum("humidity_sum") / count).alias("humidity_average"),
    )
