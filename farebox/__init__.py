"""farebox: clean raw metered-trip exports and publish trip KPIs with Spark.

The package is a set of DataFrame-in, DataFrame-out operators.  Callers
supply the SparkSession and no data rows are collected to the driver.
Actions run only where a job has to write or decide something: table and
streaming sinks, convergence checks of iterative algorithms, the size check
before a broadcast, checkpoints of reused intermediates, and model
training; everything else stays lazy.

Layout:
  functions/  Column expressions: time parsing, exact money sums, labels.
  sources/    Raw trip readers, schema checks, the payment code table,
              the warehouse catalog and its table sinks.
  operators/  Cleaning rules, KPIs, reports and further trip analytics.
  plans/      Jobs that read a folder of raw tables and run one operator
              chain end to end; each takes (spark, data_dir).
  streaming/  Structured Streaming versions of the cleaning and KPIs.
"""

__version__ = "0.1.0"
