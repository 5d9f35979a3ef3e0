"""stockroom: warehouse inventory analytics on Spark.

The library keeps the state of a warehouse network (users, products,
shipments, dispatches and their histories) as Parquet tables and offers:

* reports that denormalise that state (``plans.reports``),
* activity, stock and sketch analytics (``plans.activity``, ``plans.stock``,
  ``plans.sketches``),
* data-quality checks for keys, references and required columns
  (``plans.quality``),
* day-partitioned history marts (``plans.marts``),
* batch jobs that apply logs of JSON documents to the state and publish a new
  version of it (``plans.apply``), and
* Structured Streaming jobs over the document log (``streaming``).

Everything is expressed with the DataFrame API so that Catalyst plans it.
"""

__all__ = ["session", "schema"]
