"""lendlake: peer-to-peer lending analytics on Spark.

The package turns raw lending extracts (users, wallets, applications, offers,
loans, installments, repayments, ledger, audit trail, cache telemetry and
market rates) into validated warehouse tables and reports. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so it runs
unchanged from a laptop to a large cluster.

Sub-packages:

* ``sources``   - declared table schemas, readers and sinks (CSV staging,
                  run-partitioned staging, period-partitioned facts).
* ``functions`` - column helpers (cleaning, tiers, date keys, rounding).
* ``operators`` - the domain logic: quality, market, warehouse, reports,
                  lending, change capture, telemetry.
* ``plans``     - ready-to-run jobs that read the source tables from a folder
                  and return a result DataFrame.
* ``streaming`` - Structured Streaming jobs over the same operators.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
