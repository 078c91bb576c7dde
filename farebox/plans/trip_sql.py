"""Shared DuckDB SQL fragments stating the cleaning rules independently.

They read the raw tables by name (``trip_records``, ``trip_records_text``,
``payment_types``) and spell out conformance, the four row rules, exact
cent sums and half-away-from-zero means, so that a job's Spark plan can be
checked against plain SQL.
"""

# Accepted time text after trimming, as in farebox.functions.times.
_TIME_RE = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def parse_time_text(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({trimmed}, '{_TIME_RE}') "
            f"THEN TRY_CAST(replace({trimmed}, 'T', ' ') AS TIMESTAMP) END")


def _conformed_select(table: str, pickup: str, dropoff: str) -> str:
    return f"""
  SELECT '{table}' AS source_table,
         CAST(VendorID AS INTEGER) AS vendor_id,
         {pickup} AS pickup_datetime,
         {dropoff} AS dropoff_datetime,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         TRY_CAST(payment_type AS INTEGER) AS payment_type,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(total_amount AS DOUBLE) AS total_amount,
         tpep_pickup_datetime IS NOT NULL AS pickup_seen,
         tpep_dropoff_datetime IS NOT NULL AS dropoff_seen
  FROM {table}"""


TRIP_COLS = ("vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
             "rate_code_id, pickup_location_id, dropoff_location_id, payment_type, "
             "fare_amount, tip_amount, total_amount")

CLEAN_COLS = TRIP_COLS + ", trip_duration_min, trip_year, trip_month, trip_day, trip_hour"

_SECS = "(epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000)"

# CTEs: conformed (all raw rows), staged (first failing stage per row),
# valid (rows passing all rules), clean (the distinct enriched fact rows).
CLEAN_CTES = f"""
conformed AS (
{_conformed_select('trip_records', 'CAST(tpep_pickup_datetime AS TIMESTAMP)',
                   'CAST(tpep_dropoff_datetime AS TIMESTAMP)')}
  UNION ALL
{_conformed_select('trip_records_text', parse_time_text('tpep_pickup_datetime'),
                   parse_time_text('tpep_dropoff_datetime'))}
),
staged AS (
  SELECT *, {_SECS} AS secs,
    CASE
      WHEN NOT (pickup_seen AND dropoff_seen
                AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
                AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
                AND total_amount IS NOT NULL AND NOT isnan(total_amount)) THEN 'nulls'
      WHEN NOT (trip_distance >= 0.1 AND trip_distance <= 200) THEN 'distance'
      WHEN NOT (fare_amount >= 2.5 AND fare_amount <= 1000) THEN 'fare'
      WHEN NOT coalesce(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                        AND {_SECS} BETWEEN 60 AND 18000, false) THEN 'duration'
    END AS stage
  FROM conformed
),
valid AS (
  SELECT {TRIP_COLS}, round(secs / 60, 2) AS trip_duration_min
  FROM staged WHERE stage IS NULL
),
clean AS (
  SELECT DISTINCT {TRIP_COLS}, trip_duration_min,
         CAST(year(pickup_datetime) AS INTEGER) AS trip_year,
         CAST(month(pickup_datetime) AS INTEGER) AS trip_month,
         CAST(day(pickup_datetime) AS INTEGER) AS trip_day,
         CAST(hour(pickup_datetime) AS INTEGER) AS trip_hour
  FROM valid
)"""


def cents(x: str) -> str:
    """Whole cents of a double amount; NULL for NULL or NaN."""
    return f"CASE WHEN NOT isnan({x}) THEN CAST(round({x} * 100) AS BIGINT) END"


def exact_sum(x: str) -> str:
    return f"CAST(sum({cents(x)}) AS DOUBLE) / 100"


def exact_mean(x: str) -> str:
    s = f"sum({cents(x)})"
    n = f"count({cents(x)})"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) "
            f"AS DOUBLE) / 100 END")


def mean_of_sum(x: str) -> str:
    return f"(CAST(sum({cents(x)}) AS DOUBLE) / 100) / count({cents(x)})"


def with_clean(select: str, extra_ctes: str = "") -> str:
    """A statement over the clean fact rows (CTE ``clean``) and extra CTEs."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_CTES}{extra}\n{select}"


REVENUE_SUMMARY_CTE = f"""revenue_summary AS (
  SELECT trip_year, trip_month, trip_day,
         {exact_sum('total_amount')} AS total_revenue,
         {exact_mean('fare_amount')} AS avg_fare,
         {exact_mean('trip_duration_min')} AS avg_duration_min,
         count(*) AS total_trips
  FROM clean GROUP BY trip_year, trip_month, trip_day)"""

TRIPS_PER_HOUR_CTE = """trips_per_hour AS (
  SELECT trip_year, trip_month, trip_hour, count(*) AS total_trips
  FROM clean GROUP BY trip_year, trip_month, trip_hour)"""

TOP_PICKUP_ZONES_CTE = """top_pickup_zones AS (
  SELECT pickup_location_id, count(*) AS total_trips FROM clean
  GROUP BY pickup_location_id
  ORDER BY total_trips DESC, pickup_location_id ASC NULLS LAST LIMIT 50)"""

PAYMENT_SUMMARY_CTE = f"""payment_summary AS (
  SELECT a.payment_type, coalesce(p.payment_label, 'Unknown') AS payment_label,
         a.total_trips, a.total_revenue, a.avg_tip_amount
  FROM (SELECT payment_type, count(*) AS total_trips,
               {exact_sum('total_amount')} AS total_revenue,
               {exact_mean('tip_amount')} AS avg_tip_amount
        FROM clean GROUP BY payment_type) a
  LEFT JOIN payment_types p ON a.payment_type = CAST(p.payment_type AS INTEGER))"""


def with_kpis(select: str) -> str:
    """A statement over the clean rows and the four KPI tables as CTEs."""
    return (f"WITH {CLEAN_CTES},\n{REVENUE_SUMMARY_CTE},\n{TRIPS_PER_HOUR_CTE},\n"
            f"{TOP_PICKUP_ZONES_CTE},\n{PAYMENT_SUMMARY_CTE}\n{select}")


# The canonical columns with their raw names and whether cleaning needs them.
CANONICAL_VALUES_SQL = """(VALUES
  (1, 'vendor_id', 'VendorID', false), (2, 'pickup_datetime', 'tpep_pickup_datetime', true),
  (3, 'dropoff_datetime', 'tpep_dropoff_datetime', true), (4, 'passenger_count', 'passenger_count', false),
  (5, 'trip_distance', 'trip_distance', true), (6, 'rate_code_id', 'RatecodeID', false),
  (7, 'pickup_location_id', 'PULocationID', true), (8, 'dropoff_location_id', 'DOLocationID', false),
  (9, 'payment_type', 'payment_type', true), (10, 'fare_amount', 'fare_amount', true),
  (11, 'tip_amount', 'tip_amount', true), (12, 'total_amount', 'total_amount', true))
  AS canon(pos, canonical_name, raw_name, required)"""
