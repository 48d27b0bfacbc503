"""Stream latency and throughput analytics on Spark.

The library reads message logs (Kafka topics or stored copies of them), parses
their JSON payloads, measures each record's latency, and summarises latency and
throughput per tumbling window, as batch DataFrames or Structured Streaming
queries. It also rolls up captured window-stat logs and stored streaming
progress reports.

Subpackages:

* ``functions`` - column expressions (UTF-8 repair, JSON coercion, epoch time,
  number recognition, text formatting).
* ``sources`` - table readers, topic subscription, seeded generators, log scans.
* ``operators`` - DataFrame -> DataFrame transforms: parsers, latency, windows,
  exact and approximate percentiles, reports.
* ``streaming`` - sinks, triggers, checkpoints and progress capture for
  streaming queries.
* ``plans`` - the end-to-end jobs, each a function of ``(spark, folder)``.
"""

__version__ = "0.1.0"
