"""hitweave: clickstream and e-commerce analytics on Spark.

The library turns raw web-analytics exports into the tables an analytics
team reads every day:

* country views of event sessions with local and UTC start dates,
* flat hit, product and promotion tables unnested from visit exports,
* a deduplicated purchase-revenue ledger with negative-revenue alerts and a
  reconciliation against the final daily event export,
* a current-day cart metrics table kept in sync with repeated exports.

Everything is expressed with the DataFrame API so that Catalyst prunes
columns, pushes filters into the Parquet scans and plans the shuffles.
Modules:

``functions``  column expressions (event parameters, custom dimensions, time keys)
``operators``  DataFrame -> DataFrame building blocks (sessions, unnesting, ledger, cart)
``sources``    scans of sharded exports, delimited text, JDBC and table sinks
``plans``      the end-to-end jobs, each a function of ``(spark, tables_dir)``
``streaming``  Structured Streaming versions of the incremental jobs
"""

from hitweave.session import configure, workspace

__all__ = ["configure", "workspace"]
