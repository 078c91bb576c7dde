"""Jobs over the network of trips between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import graph as G
from farebox.plans.cleaning_jobs import load_clean_trips
from farebox.plans.trip_sql import CLEAN_CTES


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pickup/dropoff zones weighted by trips between them."""
    return G.rank_scores(G.pagerank(G.zone_edges(load_clean_trips(spark, data_dir))))


def connected_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of zones linked by any trip, ignoring direction."""
    return G.connected_groups(G.zone_edges(load_clean_trips(spark, data_dir)))


CONNECTED_ZONE_GROUPS_SQL = f"""WITH RECURSIVE {CLEAN_CTES},
links AS (
  SELECT DISTINCT pickup_location_id AS a, dropoff_location_id AS b FROM clean
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
  UNION SELECT DISTINCT dropoff_location_id, pickup_location_id FROM clean
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL),
reach(zone_id, other) AS (
  SELECT a, a FROM links
  UNION SELECT reach.zone_id, links.b FROM reach JOIN links ON reach.other = links.a)
SELECT zone_id, CAST(min(other) AS INTEGER) AS group_id FROM reach GROUP BY zone_id"""
