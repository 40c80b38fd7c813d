"""JSON reading payloads: decode, quarantine, and fold into station means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.payloads import (
    STATUS_ERROR,
    STATUS_OK,
    decoded_fields,
    json_names,
    json_raw_fields,
    payload_text,
)
from keyflow.operators.projection import project_once
from keyflow.operators.running import DEFAULT_BUCKET_WIDTH, running_totals


def decode(payloads: DataFrame) -> DataFrame:
    """``pos, status, station, temperature, humidity``: one row per payload."""
    return decode_with_errors(payloads).drop("error")


def decode_with_errors(payloads: DataFrame) -> DataFrame:
    """``pos, status, error, station, temperature, humidity``: one row per payload."""
    text = payloads.select("pos", payload_text(F.col("value")).alias("_text"))
    parts = text.select(
        "pos",
        "_text",
        json_names(F.col("_text")).alias("_names"),
        json_raw_fields(F.col("_text")).alias("_raw"),
    )
    fields = decoded_fields(F.col("_text"), F.col("_names"), F.col("_raw"))
    return project_once(parts, ["pos"], fields)


def quarantine(decoded: DataFrame) -> DataFrame:
    """``pos, reason``: payloads that could not be decoded, set aside.

    ``decoded`` comes from ``decode_with_errors``; the reason is its error.
    """
    return decoded.where(F.col("status") == F.lit(STATUS_ERROR)).select(
        "pos", F.col("error").alias("reason")
    )


def add_payload_readings(decoded: DataFrame) -> DataFrame:
    """``station, reading_count, temp_sum, humidity_sum``; also runs on a stream.

    Every decoded record with a station counts, copies included; there is no
    threshold and no unit conversion.
    """
    ok = decoded.where((F.col("status") == F.lit(STATUS_OK)) & F.col("station").isNotNull())
    return ok.groupBy("station").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.sum("temperature").alias("temp_sum"),
        F.sum("humidity").alias("humidity_sum"),
    )


def means_of_sums(added: DataFrame) -> DataFrame:
    """``station, reading_count, temp_average, humidity_average``; NaN propagates into a mean."""
    return added.select(
        "station",
        "reading_count",
        (F.col("temp_sum") / F.col("reading_count")).alias("temp_average"),
        (F.col("humidity_sum") / F.col("reading_count")).alias("humidity_average"),
    )


def payload_station_means(decoded: DataFrame) -> DataFrame:
    """Each station's means over all its decoded readings."""
    return means_of_sums(add_payload_readings(decoded))


def payload_station_changelog(
    decoded: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """``pos, station, reading_count, temp_average, humidity_average`` per reading.

    One update per decoded record with a station, in ``pos`` order within the
    station; the last update of a station equals its means.
    """
    ok = decoded.where((F.col("status") == F.lit(STATUS_OK)) & F.col("station").isNotNull())
    running = running_totals(
        ok.select("pos", "station", "temperature", "humidity"),
        ["station"],
        "pos",
        count_name="reading_count",
        sums={"_t": F.col("temperature"), "_h": F.col("humidity")},
        bucket_width=bucket_width,
    )
    return running.select(
        "pos",
        "station",
        "reading_count",
        (F.col("_t") / F.col("reading_count")).alias("temp_average"),
        (F.col("_h") / F.col("reading_count")).alias("humidity_average"),
    )
