"""Weather analyzer queries over the weather topic and the saved station state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import payloads as payload_ops
from keyflow.operators.delivery import drop_redelivered
from keyflow.operators import readings as ops
from keyflow.operators import state as state_ops
from keyflow.sources.topics import PAYLOAD_TOPIC, STATION_CHECKPOINT, WEATHER_TOPIC, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEATHER_TOPIC).select("pos", "key", "value")


def _converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hot_fahrenheit(_lines(spark, tables_dir))


def weather_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that parse, as station, Celsius and humidity."""
    return ops.parse(_lines(spark, tables_dir))


def weather_malformed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse, with their fault class."""
    return ops.malformed(_lines(spark, tables_dir))


def weather_hot_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings strictly above 30 °C."""
    return ops.hot_readings(ops.parse(_lines(spark, tables_dir)))


def weather_fahrenheit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot readings converted to Fahrenheit."""
    return _converted(spark, tables_dir)


def station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station sums, counts and means of hot readings, in the state schema."""
    return ops.station_means(_converted(spark, tables_dir))


def station_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report line per station."""
    return ops.report_lines(ops.station_means(_converted(spark, tables_dir)))


def station_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update of the per-station means in stream order."""
    return ops.station_changelog(_converted(spark, tables_dir))


def station_changelog_since_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update of the per-station means, continuing from the saved state."""
    saved = read_table(spark, tables_dir, STATION_CHECKPOINT)
    return ops.station_changelog_from(saved, _converted(spark, tables_dir))


def weather_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts at each stage of the weather job."""
    return ops.stage_counts(_lines(spark, tables_dir))


def station_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed and hot readings per station."""
    return ops.station_reading_counts(_lines(spark, tables_dir))


def station_state_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's state encoded as a JSON document."""
    return ops.state_json(ops.station_means(_converted(spark, tables_dir)))


def reading_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot readings in Fahrenheit encoded as JSON payloads."""
    return ops.encode_readings(_converted(spark, tables_dir))


def weather_analyzer_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station means counting each topic record once, however often redelivered."""
    lines = drop_redelivered(read_table(spark, tables_dir, WEATHER_TOPIC).drop("ts"))
    means = ops.station_means(ops.hot_fahrenheit(lines))
    return means.select(
        "station",
        means["temp_count"].alias("hot_count"),
        "temp_average",
        "humidity_average",
    )


def weather_state_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved station state with the topic's hot readings folded in."""
    saved = read_table(spark, tables_dir, STATION_CHECKPOINT)
    return state_ops.resume_station_state(saved, _converted(spark, tables_dir))


def station_report_lines_resumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines of the resumed station state: saved state plus the topic's readings."""
    return ops.report_lines(weather_state_resume(spark, tables_dir))


def station_checkpoint_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved stations whose sums, counts and means disagree."""
    return state_ops.validate_station_state(read_table(spark, tables_dir, STATION_CHECKPOINT))


def station_checkpoint_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved station state rebuilt from its sums and counts, with what changed."""
    return state_ops.repair_station_state(read_table(spark, tables_dir, STATION_CHECKPOINT))


def reading_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON payloads decoded into typed records with a status."""
    return payload_ops.decode(read_table(spark, tables_dir, PAYLOAD_TOPIC))


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that cannot be decoded, with their position and the reason."""
    decoded = payload_ops.decode_with_errors(read_table(spark, tables_dir, PAYLOAD_TOPIC))
    return payload_ops.quarantine(decoded)


def payload_station_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update of the JSON-payload station means in stream order."""
    decoded = payload_ops.decode(read_table(spark, tables_dir, PAYLOAD_TOPIC))
    return payload_ops.payload_station_changelog(decoded)


def weather_rejects_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per station field and fault class, to find failing sensors."""
    return ops.rejects_per_station(_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views, used to
# test the queries above. A measure parses when it follows the JVM floating
# literal grammar: decimal (optional exponent and d/f suffix), hexadecimal
# with a binary exponent, or signed NaN / Infinity.
def _measure_sql(field: str) -> str:
    t = f"regexp_replace({field}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    hexa = r"^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$"
    return f"""(CASE
      WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
        THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE)
      WHEN regexp_matches({t}, '{hexa}')
           AND regexp_extract({t}, '{hexa}', 2) || regexp_extract({t}, '{hexa}', 3) <> ''
        THEN (CASE WHEN regexp_extract({t}, '{hexa}', 1) = '-' THEN -1.0 ELSE 1.0 END)
             * (coalesce(TRY_CAST(nullif('0x' || regexp_extract({t}, '{hexa}', 2), '0x') AS BIGINT), 0)
                + coalesce(TRY_CAST(nullif('0x' || regexp_extract({t}, '{hexa}', 3), '0x') AS BIGINT), 0)
                  / pow(16.0, length(regexp_extract({t}, '{hexa}', 3))))
             * pow(2.0, CAST(regexp_extract({t}, '{hexa}', 4) AS INTEGER))
      WHEN regexp_full_match({t}, '[+-]?NaN') THEN 'nan'::DOUBLE
      WHEN regexp_full_match({t}, '[+]?Infinity') THEN 'inf'::DOUBLE
      WHEN {t} = '-Infinity' THEN '-inf'::DOUBLE
    END)"""


PARSED_LINES_SQL = f"""
WITH split AS (
  SELECT pos, key, value,
         value IS NULL OR regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = ''
           AS is_empty,
         string_split(rtrim(value, ','), ',') AS f
  FROM weather_lines
), fields AS (
  SELECT pos, key, value, is_empty, len(f) = 3 AS three,
         CASE WHEN len(f) = 3 THEN regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END
           AS station,
         CASE WHEN len(f) = 3 THEN {_measure_sql('f[2]')} END AS celsius,
         CASE WHEN len(f) = 3 THEN {_measure_sql('f[3]')} END AS humidity
  FROM split
), lines AS (
  SELECT pos, key, value, station, celsius, humidity,
         CASE WHEN is_empty THEN 'empty'
              WHEN NOT three THEN 'field_count'
              WHEN celsius IS NULL OR humidity IS NULL THEN 'bad_number' END AS reject
  FROM fields
), parsed AS (
  SELECT pos, key, station, celsius, humidity FROM lines WHERE reject IS NULL
), hot AS (
  SELECT pos, station, celsius, humidity,
         celsius * 1.8::DOUBLE + 32.0::DOUBLE AS temperature_f
  FROM parsed WHERE celsius > 30.0 AND NOT isnan(celsius)
), means AS (
  SELECT station, sum(temperature_f) AS temp_sum, count(*) AS temp_count,
         sum(temperature_f) / count(*) AS temp_average,
         sum(humidity) AS humidity_sum, count(*) AS humidity_count,
         sum(humidity) / count(*) AS humidity_average
  FROM hot GROUP BY station
)
"""


def _one_decimal_sql(x: str) -> str:
    return (
        f"CASE WHEN isnan({x}) THEN 'NaN' WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' "
        f"WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
        f"ELSE CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 1)) AS VARCHAR) END"
    )


def report_sql(station: str, t: str, h: str) -> str:
    """SQL for the report line of a station and its two means."""
    return (
        f"{station} || ' : Temperature moyenne = ' || ({_one_decimal_sql(t)}) || "
        f"' F , Humidite moyenne = ' || ({_one_decimal_sql(h)}) || ' %'"
    )


PARSED_READINGS_SQL = PARSED_LINES_SQL + "SELECT pos, key, station, celsius, humidity FROM parsed"
MALFORMED_LINES_SQL = PARSED_LINES_SQL + "SELECT pos, value, reject FROM lines WHERE reject IS NOT NULL"
HOT_READINGS_SQL = PARSED_LINES_SQL + "SELECT pos, station, celsius, humidity FROM hot"
FAHRENHEIT_READINGS_SQL = PARSED_LINES_SQL + "SELECT pos, station, temperature_f, humidity FROM hot"
STATION_MEANS_SQL = PARSED_LINES_SQL + "SELECT * FROM means"
STATION_REPORT_LINES_SQL = (
    PARSED_LINES_SQL
    + f"SELECT station AS key, {report_sql('station', 'temp_average', 'humidity_average')} AS value "
    + "FROM means"
)
STATION_CHANGELOG_SQL = PARSED_LINES_SQL + f"""
, running AS (
  SELECT pos, station,
         count(*) OVER w AS temp_count,
         sum(temperature_f) OVER w / count(*) OVER w AS temp_average,
         sum(humidity) OVER w / count(*) OVER w AS humidity_average
  FROM hot
  WINDOW w AS (PARTITION BY station ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT pos, station, temp_count, temp_average, humidity_average,
       {report_sql('station', 'temp_average', 'humidity_average')} AS report
FROM running
"""
RESUMED_STATION_CHANGELOG_SQL = PARSED_LINES_SQL + f"""
, running AS (
  SELECT h.pos, h.station,
         coalesce(s.temp_count, 0) + count(*) OVER w AS temp_count,
         (coalesce(s.temp_sum, 0) + sum(h.temperature_f) OVER w)
           / (coalesce(s.temp_count, 0) + count(*) OVER w) AS temp_average,
         (coalesce(s.humidity_sum, 0) + sum(h.humidity) OVER w)
           / (coalesce(s.humidity_count, 0) + count(*) OVER w) AS humidity_average
  FROM hot h LEFT JOIN station_checkpoint s ON h.station = s.station
  WINDOW w AS (PARTITION BY h.station ORDER BY h.pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT pos, station, temp_count, temp_average, humidity_average,
       {report_sql('station', 'temp_average', 'humidity_average')} AS report
FROM running
"""
STAGE_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT stage, records FROM (
  SELECT 1 AS o, 'read' AS stage, (SELECT count(*) FROM lines) AS records
  UNION ALL SELECT 2, 'rejected_empty', (SELECT count(*) FROM lines WHERE reject = 'empty')
  UNION ALL SELECT 3, 'rejected_field_count', (SELECT count(*) FROM lines WHERE reject = 'field_count')
  UNION ALL SELECT 4, 'rejected_bad_number', (SELECT count(*) FROM lines WHERE reject = 'bad_number')
  UNION ALL SELECT 5, 'parsed', (SELECT count(*) FROM parsed)
  UNION ALL SELECT 6, 'hot', (SELECT count(*) FROM hot)
  UNION ALL SELECT 7, 'not_hot', (SELECT count(*) FROM parsed) - (SELECT count(*) FROM hot)
  UNION ALL SELECT 8, 'stations', (SELECT count(DISTINCT station) FROM hot)
)
"""
STATION_READING_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT p.station, count(*) AS parsed,
       count(*) FILTER (WHERE p.celsius > 30.0 AND NOT isnan(p.celsius)) AS hot,
       (count(*) FILTER (WHERE p.celsius > 30.0 AND NOT isnan(p.celsius)))::DOUBLE / count(*) AS hot_share
FROM parsed p GROUP BY p.station
"""
DISTINCT_RECORD_STATION_MEANS_SQL = PARSED_LINES_SQL.replace(
    "FROM weather_lines", "FROM (SELECT DISTINCT ON (pos) * FROM weather_lines)"
) + """
SELECT station, temp_count AS hot_count, temp_average, humidity_average FROM means
"""
RESUMED_STATION_STATE_SQL = PARSED_LINES_SQL + """
, merged AS (
  SELECT coalesce(s.station, m.station) AS station,
         coalesce(s.temp_sum, 0) + coalesce(m.temp_sum, 0) AS temp_sum,
         coalesce(s.temp_count, 0) + coalesce(m.temp_count, 0) AS temp_count,
         coalesce(s.humidity_sum, 0) + coalesce(m.humidity_sum, 0) AS humidity_sum,
         coalesce(s.humidity_count, 0) + coalesce(m.humidity_count, 0) AS humidity_count,
         m.station IS NOT NULL AS fresh, s.temp_average AS saved_ta, s.humidity_average AS saved_ha
  FROM station_checkpoint s FULL OUTER JOIN means m ON s.station = m.station
)
SELECT station, temp_sum, temp_count,
       CASE WHEN fresh THEN temp_sum / temp_count ELSE saved_ta END AS temp_average,
       humidity_sum, humidity_count,
       CASE WHEN fresh THEN humidity_sum / humidity_count ELSE saved_ha END AS humidity_average
FROM merged
"""
INCONSISTENT_STATIONS_SQL = """
WITH c AS (
  SELECT station, temp_count, humidity_count, temp_average, humidity_average,
         temp_sum / temp_count AS t, humidity_sum / humidity_count AS h
  FROM station_checkpoint
)
SELECT station, problem FROM (
  SELECT station,
    CASE WHEN temp_count <> humidity_count THEN 'count_mismatch'
         WHEN temp_count < 1 THEN 'bad_count'
         WHEN NOT ((isnan(temp_average) AND isnan(t)) OR temp_average = t
                   OR (isfinite(temp_average) AND isfinite(t)
                       AND abs(temp_average - t) <= 1e-9 * greatest(abs(temp_average), abs(t))))
           THEN 'temp_average'
         WHEN NOT ((isnan(humidity_average) AND isnan(h)) OR humidity_average = h
                   OR (isfinite(humidity_average) AND isfinite(h)
                       AND abs(humidity_average - h) <= 1e-9 * greatest(abs(humidity_average), abs(h))))
           THEN 'humidity_average'
    END AS problem
  FROM c
) WHERE problem IS NOT NULL
"""
REJECTS_PER_STATION_SQL = PARSED_LINES_SQL + """
SELECT CASE WHEN reject <> 'empty'
            THEN regexp_replace(string_split(value, ',')[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
       END AS station,
       reject, count(*) AS lines
FROM lines WHERE reject IS NOT NULL GROUP BY 1, 2
"""

# Strict payload decoding in DuckDB. DuckDB's JSON reader also accepts
# trailing commas and bare NaN / Infinity, so those spellings are rejected
# explicitly; every JSON function runs only on text that passed validation.
_MEASURE_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity'"


def _measure_ok_sql(kind: str, text: str) -> str:
    return (
        f"({kind} IS NULL OR {kind} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') "
        f"OR ({kind} = 'VARCHAR' AND regexp_full_match({text}, {_MEASURE_SQL})))"
    )


def _measure_value_sql(kind: str, text: str) -> str:
    return f"CASE WHEN {kind} IS NULL OR {kind} = 'NULL' THEN 0.0 ELSE TRY_CAST({text} AS DOUBLE) END"


DECODED_PAYLOADS_SQL = rf"""
WITH payloads AS (
  SELECT pos, value, CASE WHEN value IS NOT NULL THEN decode(value) END AS t
  FROM reading_payloads
), checked AS (
  SELECT pos, t,
         value IS NULL OR octet_length(value) = 0 OR trim(t, ' ' || chr(9) || chr(10) || chr(13)) = 'null'
           AS is_null,
         coalesce(json_valid(t), false)
           AND NOT regexp_matches(t, ',\s*[}}\]]')
           AND NOT regexp_matches(t, '[:\[,]\s*[-+]?(NaN|Infinity)')
           AS well_formed
  FROM payloads
), named AS (
  SELECT pos, t, is_null,
         CASE WHEN NOT is_null AND well_formed AND json_type(t) = 'OBJECT' THEN json_keys(t) END AS names
  FROM checked
), parts AS (
  SELECT pos, is_null, names,
         CASE WHEN names IS NOT NULL THEN json_extract_string(t, '$.station') END AS station,
         CASE WHEN names IS NOT NULL THEN coalesce(json_type(t, '$.station'), 'NULL') IN ('VARCHAR', 'NULL')
              END AS textual,
         CASE WHEN names IS NOT NULL THEN json_type(t, '$.temperature') END AS t_kind,
         CASE WHEN names IS NOT NULL THEN json_extract_string(t, '$.temperature') END AS t_text,
         CASE WHEN names IS NOT NULL THEN json_type(t, '$.humidity') END AS h_kind,
         CASE WHEN names IS NOT NULL THEN json_extract_string(t, '$.humidity') END AS h_text
  FROM named
), decoded AS (
  SELECT pos, station, textual, t_kind, t_text, h_kind, h_text,
         CASE WHEN is_null THEN 'null'
              WHEN names IS NULL THEN 'error'
              WHEN len(list_filter(names, lambda k: k NOT IN ('station', 'temperature', 'humidity'))) > 0
                THEN 'error'
              WHEN {_measure_ok_sql('t_kind', 't_text')} AND {_measure_ok_sql('h_kind', 'h_text')}
                AND textual THEN 'ok'
              ELSE 'error' END AS status,
         CASE WHEN is_null THEN NULL
              WHEN names IS NULL THEN 'malformed'
              WHEN len(list_filter(names, lambda k: k NOT IN ('station', 'temperature', 'humidity'))) > 0
                THEN 'unknown_field'
              WHEN {_measure_ok_sql('t_kind', 't_text')} AND {_measure_ok_sql('h_kind', 'h_text')}
                THEN CASE WHEN NOT textual THEN 'not_text' END
              ELSE 'not_numeric' END AS error
  FROM parts
), readings AS (
  SELECT pos, status, error,
         CASE WHEN status = 'ok' THEN station END AS station,
         CASE WHEN status = 'ok' THEN {_measure_value_sql('t_kind', 't_text')} END AS temperature,
         CASE WHEN status = 'ok' THEN {_measure_value_sql('h_kind', 'h_text')} END AS humidity
  FROM decoded
)
"""
DECODED_READINGS_SQL = (
    DECODED_PAYLOADS_SQL + "SELECT pos, status, station, temperature, humidity FROM readings"
)
QUARANTINED_PAYLOADS_SQL = (
    DECODED_PAYLOADS_SQL + "SELECT pos, error AS reason FROM readings WHERE status = 'error'"
)
PAYLOAD_STATION_MEANS_SQL = DECODED_PAYLOADS_SQL + """
SELECT station, count(*) AS reading_count,
       sum(temperature) / count(*) AS temp_average, sum(humidity) / count(*) AS humidity_average
FROM readings WHERE status = 'ok' AND station IS NOT NULL GROUP BY station
"""
PAYLOAD_STATION_CHANGELOG_SQL = DECODED_PAYLOADS_SQL + """
SELECT pos, station, count(*) OVER w AS reading_count,
       sum(temperature) OVER w / count(*) OVER w AS temp_average,
       sum(humidity) OVER w / count(*) OVER w AS humidity_average
FROM readings WHERE status = 'ok' AND station IS NOT NULL
WINDOW w AS (PARTITION BY station ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
RESUMED_STATION_REPORT_LINES_SQL = (
    "SELECT station AS key, "
    + report_sql("station", "temp_average", "humidity_average")
    + " AS value FROM ("
    + RESUMED_STATION_STATE_SQL
    + ")"
)

MOVING_MEANS_SQL = PARSED_LINES_SQL.replace(
    "FROM weather_lines",
    "FROM (SELECT * REPLACE (epoch_us(ts) // 3600000000 AS pos) FROM weather_lines)",
) + """
SELECT station, make_timestamp((pos + n) * 3600000000) AS window_end, count(*) AS hot_count,
       sum(temperature_f) / count(*) AS temp_average, sum(humidity) / count(*) AS humidity_average
FROM hot, range(1, 25) AS hours(n) GROUP BY station, pos + n
"""


def _fits_sql(measure: str, count: str) -> str:
    saved, mean = f"{measure}_average", f"({measure}_sum / nullif({count}, 0))"
    return f"""coalesce({count} >= 1 AND ((isnan({saved}) AND isnan({mean})) OR {saved} = {mean}
      OR (isfinite({saved}) AND isfinite({mean})
          AND abs({saved} - {mean}) <= 1e-9 * greatest(abs({saved}), abs({mean})))), false)"""


REPAIRED_STATIONS_SQL = f"""
WITH explained AS (
  SELECT *,
    {_fits_sql('temp', 'temp_count')}::INT + {_fits_sql('humidity', 'temp_count')}::INT AS by_temp,
    {_fits_sql('temp', 'humidity_count')}::INT + {_fits_sql('humidity', 'humidity_count')}::INT AS by_humidity
  FROM station_checkpoint
), decided AS (
  SELECT *, CASE WHEN temp_count = humidity_count AND temp_count >= 1 THEN temp_count
                 WHEN temp_count = humidity_count THEN NULL
                 WHEN by_temp > by_humidity THEN temp_count
                 WHEN by_temp < by_humidity THEN humidity_count END AS n
  FROM explained
), checked AS (
  SELECT *, n IS NOT NULL AND NOT {_fits_sql('temp', 'n')} AS new_temp,
            n IS NOT NULL AND NOT {_fits_sql('humidity', 'n')} AS new_humidity
  FROM decided
), named AS (
  SELECT *, concat_ws(',', CASE WHEN temp_count <> n THEN 'temp_count' END,
                           CASE WHEN new_temp THEN 'temp_average' END,
                           CASE WHEN humidity_count <> n THEN 'humidity_count' END,
                           CASE WHEN new_humidity THEN 'humidity_average' END) AS changed
  FROM checked
)
SELECT station, temp_sum, coalesce(n, temp_count) AS temp_count,
       CASE WHEN new_temp THEN temp_sum / n ELSE temp_average END AS temp_average,
       humidity_sum, coalesce(n, humidity_count) AS humidity_count,
       CASE WHEN new_humidity THEN humidity_sum / n ELSE humidity_average END AS humidity_average,
       CASE WHEN n IS NULL THEN 'unresolved' WHEN changed <> '' THEN 'repaired' ELSE 'ok' END AS status,
       changed
FROM named
"""
