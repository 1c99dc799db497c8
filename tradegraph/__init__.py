"""tradegraph: marketplace sales and trade-network analytics on Spark.

The package turns one ledger of sales (who sold which asset to whom, when, for how much)
into market reports, temporal trade-network metrics and the distributions of those
metrics.  Everything is a plain function from DataFrame to DataFrame, so results stay one
lazy Catalyst plan from the scan to the sink.

Sub-packages:

* ``functions`` - column expressions shared by the operators (rounding, parsing, time).
* ``plans`` - views of the ledger: point views and trailing windows on a time grid.
* ``operators`` - market reports, graph tables, network metrics, distributions, series.
* ``sources`` - raw export readers, metric result readers, report writers.
* ``streaming`` - incremental ingest and continuously maintained metrics.
* ``jobs`` - ready-made runs over a folder of tables, one per report or metric.
"""

from tradegraph.plans.views import Views

__all__ = ["Views"]
