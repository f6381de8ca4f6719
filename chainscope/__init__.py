"""chainscope: ledger analytics for proof-of-work coin exports on Apache Spark.

The package answers three families of questions about a coin ledger made of
blocks, transactions, transaction outputs (vout) and inputs (vin):

* activity over time (monthly and daily transaction counts, volume, trends),
* money flows (who funded an address, balances, hot receivers),
* price modelling (daily ledger features joined to market prices, linear and
  random-forest regressions and their errors).

Everything is expressed with DataFrame operators and ``pyspark.ml`` so that
Catalyst can prune columns, push filters into the Parquet scan, combine
aggregates map-side and pick join strategies at run time.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
