"""The payment code dimension.

Labels come from the ``payment_types`` table when one is given.  The default
below is the standard meter code list, used when no table is supplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.raw import read_table

# Standard payment codes of metered trip feeds and their labels.
DEFAULT_PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Label for codes without a row in the code table, and for NULL codes.
UNMAPPED_LABEL = "Unknown"


def default_payment_types(spark: SparkSession) -> DataFrame:
    rows = sorted(DEFAULT_PAYMENT_LABELS.items())
    return spark.createDataFrame(rows, "payment_type int, payment_label string")


def read_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored code table, typed as (payment_type int, payment_label string)."""
    df = read_table(spark, data_dir, "payment_types")
    return df.select(F.col("payment_type").cast("int").alias("payment_type"),
                     F.col("payment_label").cast("string").alias("payment_label"))


def attach_label(df: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Left-join labels on payment_type; unmapped and NULL codes read 'Unknown'.

    The code table is a fixed dimension (one row per code), so the planner
    broadcasts it from its file size; no row of ``df`` is lost or repeated.
    """
    labels = payment_types.select("payment_type", "payment_label")
    return (df.join(labels, "payment_type", "left")
            .withColumn("payment_label", F.coalesce(F.col("payment_label"), F.lit(UNMAPPED_LABEL))))
