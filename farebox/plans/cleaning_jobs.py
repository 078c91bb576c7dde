"""Jobs for raw-input checks and each step of trip cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.times import parse_wall_clock
from farebox.operators import cleaning as C
from farebox.plans.trip_sql import (CANONICAL_VALUES_SQL, CLEAN_COLS, TRIP_COLS, parse_time_text,
                                    with_clean)
from farebox.sources import raw as R


def _conformed(spark: SparkSession, data_dir: str, tag_source: bool = False) -> DataFrame:
    return R.conformed_trips(spark, data_dir, keep_presence=True, tag_source=tag_source)


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact rows of both raw exports in ``data_dir``."""
    return C.clean_trips(_conformed(spark, data_dir))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw exports as one relation of the twelve canonical columns."""
    return R.conformed_trips(spark, data_dir)


CONFORM_COLUMNS_SQL = with_clean(f"SELECT {TRIP_COLS} FROM conformed")


def validate_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which canonical columns each raw export provides, and under what name.

    Fails when an export lacks a column that the cleaning needs.
    """
    rows = []
    for name, df in R.read_raw_exports(spark, data_dir):
        R.check_required(name, df)
        rows.extend(R.schema_report(name, df))
    return spark.createDataFrame(
        rows, "table_name string, canonical_name string, source_name string, "
              "required boolean, present boolean")


VALIDATE_RAW_SCHEMA_SQL = f"""
SELECT t.table_name, canon.canonical_name,
       coalesce(raw.column_name, alt.column_name) AS source_name,
       canon.required, coalesce(raw.column_name, alt.column_name) IS NOT NULL AS present
FROM (VALUES ('trip_records'), ('trip_records_text')) AS t(table_name)
CROSS JOIN {CANONICAL_VALUES_SQL}
LEFT JOIN information_schema.columns raw
  ON raw.table_name = t.table_name AND lower(raw.column_name) = lower(canon.raw_name)
LEFT JOIN information_schema.columns alt
  ON alt.table_name = t.table_name AND lower(alt.column_name) = lower(canon.canonical_name)"""


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored columns, types and row count of each raw export."""
    return R.input_profile(R.read_raw_exports(spark, data_dir))


INPUT_PROFILE_SQL = """
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS column_position,
       CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type) END
         AS data_type,
       n.total_rows
FROM information_schema.columns c
JOIN (SELECT 'trip_records' AS table_name, count(*) AS total_rows FROM trip_records
      UNION ALL SELECT 'trip_records_text', count(*) FROM trip_records_text) n USING (table_name)"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and blank-text counts per stored column of each raw export."""
    return R.null_profile(R.read_raw_exports(spark, data_dir))


# Stored columns of the two raw exports, with their stored types.
_FEES = ("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
         "congestion_surcharge")
TRIP_RECORDS_COLUMNS = (
    [("VendorID", "int"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
     ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
     ("store_and_fwd_flag", "string"), ("PULocationID", "int"), ("DOLocationID", "int"),
     ("payment_type", "bigint"), ("fare_amount", "double")]
    + [(c, "double") for c in _FEES] + [("Airport_fee", "double"), ("cbd_congestion_fee", "double")])
TRIP_RECORDS_TEXT_COLUMNS = [
    (c.lower(), {"timestamp": "string", "bigint": "double" if c in ("passenger_count", "RatecodeID")
                 else "bigint"}.get(t, t))
    for c, t in TRIP_RECORDS_COLUMNS]


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    c = f'"{column}"'
    nan = f"count_if(isnan({c}))" if data_type == "double" else "0"
    blank = (f"count_if(trim(regexp_replace({c}, '\\s', ' ', 'g')) = '')"
             if data_type == "string" else "0")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, "
            f"count(*) - count({c}) AS null_count, CAST({nan} AS BIGINT) AS nan_count, "
            f"CAST({blank} AS BIGINT) AS empty_text_count FROM {table}")


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [_column_profile_sql("trip_records", c, t) for c, t in TRIP_RECORDS_COLUMNS]
    + [_column_profile_sql("trip_records_text", c, t) for c, t in TRIP_RECORDS_TEXT_COLUMNS])


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows with every value the trip rules need."""
    return C.drop_incomplete(_conformed(spark, data_dir))


DROP_INCOMPLETE_SQL = with_clean(
    f"SELECT {TRIP_COLS} FROM staged WHERE stage IS NULL OR stage <> 'nulls'")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pickup/dropoff text of the text export beside the parsed times."""
    df = R.read_table(spark, data_dir, "trip_records_text")
    found = R.match_columns(df)
    p, d = F.col(f"`{found['pickup_datetime']}`"), F.col(f"`{found['dropoff_datetime']}`")
    return df.select(p.cast("string").alias("pickup_text"),
                     parse_wall_clock(p.cast("string")).alias("pickup_datetime"),
                     d.cast("string").alias("dropoff_text"),
                     parse_wall_clock(d.cast("string")).alias("dropoff_datetime"))


PARSE_TIMESTAMPS_SQL = f"""
SELECT tpep_pickup_datetime AS pickup_text, {parse_time_text('tpep_pickup_datetime')} AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_text, {parse_time_text('tpep_dropoff_datetime')} AS dropoff_datetime
FROM trip_records_text"""


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows whose distance lies within the allowed range."""
    return C.filter_distance(_conformed(spark, data_dir))


FILTER_DISTANCE_SQL = with_clean(
    f"SELECT {TRIP_COLS} FROM staged WHERE stage IS NULL OR stage IN ('fare', 'duration')")


def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance-valid rows whose fare lies within the allowed range."""
    return C.filter_fare(_conformed(spark, data_dir))


FILTER_FARE_SQL = with_clean(
    f"SELECT {TRIP_COLS} FROM staged WHERE stage IS NULL OR stage = 'duration'")


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare-valid rows lasting one minute to five hours, with their minutes."""
    return C.trip_duration(_conformed(spark, data_dir))


TRIP_DURATION_SQL = with_clean(f"SELECT {TRIP_COLS}, trip_duration_min FROM valid")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup time of each duration-valid row with its calendar parts."""
    return C.calendar_parts(_conformed(spark, data_dir))


CALENDAR_PARTS_SQL = with_clean("""SELECT pickup_datetime,
  CAST(year(pickup_datetime) AS INTEGER) AS trip_year,
  CAST(month(pickup_datetime) AS INTEGER) AS trip_month,
  CAST(day(pickup_datetime) AS INTEGER) AS trip_day,
  CAST(hour(pickup_datetime) AS INTEGER) AS trip_hour FROM valid""")


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid trips with the number of copies that collapsed."""
    return C.dedup_with_copies(_conformed(spark, data_dir))


DEDUP_TRIPS_SQL = with_clean(f"""SELECT {CLEAN_COLS}, count(*) AS copies FROM (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS trip_year,
         CAST(month(pickup_datetime) AS INTEGER) AS trip_month,
         CAST(day(pickup_datetime) AS INTEGER) AS trip_day,
         CAST(hour(pickup_datetime) AS INTEGER) AS trip_hour FROM valid) v
GROUP BY ALL""")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact table: conformed, validated, enriched, de-duplicated."""
    return load_clean_trips(spark, data_dir)


CLEAN_TRIPS_SQL = with_clean(f"SELECT {CLEAN_COLS} FROM clean")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and left after each cleaning stage."""
    return C.cleaning_funnel(_conformed(spark, data_dir))


CLEANING_FUNNEL_SQL = with_clean("""
SELECT * FROM (
  SELECT 1 AS stage_order, 'nulls' AS stage, r1 AS rows_removed, raw_rows - r1 AS rows_left FROM counts
  UNION ALL SELECT 2, 'distance', r2, raw_rows - r1 - r2 FROM counts
  UNION ALL SELECT 3, 'fare', r3, raw_rows - r1 - r2 - r3 FROM counts
  UNION ALL SELECT 4, 'duration', r4, raw_rows - r1 - r2 - r3 - r4 FROM counts
  UNION ALL SELECT 5, 'duplicates', r5, raw_rows - r1 - r2 - r3 - r4 - r5 FROM counts)""",
    extra_ctes="""counts AS (
  SELECT (SELECT count(*) FROM staged) AS raw_rows,
         (SELECT count(*) FROM staged WHERE stage = 'nulls') AS r1,
         (SELECT count(*) FROM staged WHERE stage = 'distance') AS r2,
         (SELECT count(*) FROM staged WHERE stage = 'fare') AS r3,
         (SELECT count(*) FROM staged WHERE stage = 'duration') AS r4,
         (SELECT count(*) FROM valid) - (SELECT count(*) FROM clean) AS r5)""")


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row a rule removed, with its export and first failing stage."""
    return C.rejected_rows(_conformed(spark, data_dir, tag_source=True))


REJECTED_TRIPS_SQL = with_clean(
    f"SELECT source_table, stage, {TRIP_COLS} FROM staged WHERE stage IS NOT NULL")


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips that arrived more than once, with their number of copies."""
    return C.repeated_trips(_conformed(spark, data_dir))


DUPLICATE_TRIP_REPORT_SQL = with_clean(
    f"SELECT {TRIP_COLS}, count(*) AS copies FROM valid GROUP BY ALL HAVING count(*) >= 2")
