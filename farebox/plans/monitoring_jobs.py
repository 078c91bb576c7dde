"""Jobs that watch demand, fleet size and billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import monitoring as M
from farebox.operators.drift import AMOUNTS, CODES, feed_drift
from farebox.plans.cleaning_jobs import load_clean_trips
from farebox.plans.trip_sql import with_clean
from farebox.sources.raw import read_raw_exports


def zone_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones whose pickups on a day are far from what is usual for the weekday."""
    return M.zone_demand_alerts(load_clean_trips(spark, data_dir))


ZONE_DEMAND_ALERTS_SQL = with_clean("""
SELECT * FROM (
  SELECT z.pickup_location_id, CAST(d.day AS DATE) AS pickup_date,
         CAST(coalesce(sum(t.n) FILTER (WHERE t.day = d.day), 0) AS BIGINT) AS total_trips,
         coalesce(sum(t.n) FILTER (WHERE t.day < d.day), 0) / 4 AS usual_trips
  FROM (SELECT DISTINCT pickup_location_id FROM daily) z
  CROSS JOIN (SELECT unnest(generate_series(DATE '2025-01-29', DATE '2025-03-31', INTERVAL 1 DAY)) AS day) d
  LEFT JOIN daily t ON t.pickup_location_id IS NOT DISTINCT FROM z.pickup_location_id
                   AND date_diff('day', t.day, d.day) IN (0, 7, 14, 21, 28)
  GROUP BY z.pickup_location_id, d.day)
WHERE abs(total_trips - usual_trips) > 3 * sqrt(greatest(usual_trips, 1))""", extra_ctes="""daily AS (
  SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS day, count(*) AS n FROM clean
  WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY ALL)""")


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way at once and hours driven, for each hour, to size the fleet."""
    return M.peak_trips_under_way(load_clean_trips(spark, data_dir))


PEAK_TRIPS_UNDER_WAY_SQL = with_clean("""
SELECT make_timestamp(h * 3600000000) AS hour_start, CAST(max(under_way) AS BIGINT) AS peak_trips,
       sum(driven) / 3600000000 AS vehicle_hours
FROM (SELECT h, driven, sum(step) OVER (PARTITION BY h ORDER BY moment, step
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS under_way
      FROM (SELECT h, greatest(a, h * 3600000000) AS moment, 1 AS step,
                   least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000) AS driven FROM hours
            UNION ALL SELECT h, least(b, (h + 1) * 3600000000), -1, 0 FROM hours))
GROUP BY h""", extra_ctes="""hours AS (
  SELECT a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h
  FROM (SELECT epoch_us(pickup_datetime) AS a, epoch_us(dropoff_datetime) AS b FROM clean))""")


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and vendor, how many billed totals differ from the sum of their charges."""
    return M.charge_reconciliation(read_raw_exports(spark, data_dir))


_GAP = "TRY_CAST(total_amount AS DECIMAL(18, 6))" + "".join(
    f" - TRY_CAST({c} AS DECIMAL(18, 6))" for c in M.CHARGES)

CHARGE_RECONCILIATION_SQL = f"""
SELECT source_table, vendor_id,
       CASE WHEN gap IS NULL THEN 'incomplete' WHEN abs(gap) < 0.005 THEN 'matched'
            ELSE 'mismatched' END AS status,
       count(*) AS total_rows, CAST(round(sum(gap), 2) AS DOUBLE) AS difference
FROM (SELECT 'trip_records' AS source_table, CAST(VendorID AS INTEGER) AS vendor_id, {_GAP} AS gap
      FROM trip_records
      UNION ALL SELECT 'trip_records_text', CAST(VendorID AS INTEGER), {_GAP} FROM trip_records_text)
GROUP BY ALL"""


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's trips differ from the month before, column by column."""
    return feed_drift(load_clean_trips(spark, data_dir))


_CELLS = " UNION ALL ".join(
    f"SELECT trip_year * 12 + trip_month AS m, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, count(*) AS n "
    f"FROM clean GROUP BY ALL" for c in AMOUNTS + CODES)

FEED_DRIFT_REPORT_SQL = with_clean(f"""
SELECT CAST((m - 1) // 12 AS INTEGER) AS trip_year, CAST((m - 1) % 12 + 1 AS INTEGER) AS trip_month, column_name,
       CASE WHEN column_name IN {CODES} THEN sum(abs(step)) / 2 ELSE max(abs(reached)) END AS drift
FROM (SELECT *, sum(step) OVER (PARTITION BY m, column_name ORDER BY v NULLS FIRST) AS reached
      FROM (SELECT m, column_name, v, sum(share) AS step FROM sides GROUP BY ALL))
GROUP BY m, column_name""", f"""cells AS ({_CELLS}),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY m, column_name) AS share FROM cells),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS previous FROM (SELECT DISTINCT m FROM cells)),
sides AS (SELECT m, column_name, v, share FROM shares JOIN months USING (m) WHERE previous IS NOT NULL
          UNION ALL SELECT months.m, column_name, v, -share FROM shares JOIN months ON shares.m = previous)""")
