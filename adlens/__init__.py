"""adlens: mobile advertising log analytics on Spark DataFrames.

The package turns raw ad logs into a typed event table, reports the
request-to-win funnel by many dimensions, tags events with context, links
device ids into users and keeps daily user profiles. Every job is a
function from DataFrames (or table folders) to a DataFrame, so Catalyst
plans the whole job and the work scales with the cluster.

Modules:

* ``functions``  column expressions shared by the jobs (text tests, number
  parsing, device ids, geohash cells, code labels)
* ``sources``    table readers, raw log ingest, dictionaries and sinks
* ``operators``  DataFrame-to-DataFrame building blocks (funnel measures,
  reports, taggers, geography, connected components, profiles)
* ``plans``      the runnable jobs, each taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the funnel and the
  identity graph
"""

__version__ = "0.1.0"
