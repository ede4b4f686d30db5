"""fleetscope: vehicle-telemetry analytics on Apache Spark.

Sensor readings arrive as JSON messages on a topic. fleetscope decodes them,
enriches them with the car registry and its two lookups (models and colors),
flags readings that break a driving rule (speeding, wrong gear, high engine
speed) and summarises the alerts. Every transform is a plain function from
DataFrames to a DataFrame, so the same code serves batch history and
checkpointed Structured Streaming jobs.

Layout:

- ``sources``: tables, CSV snapshots and file- or Kafka-backed topics.
- ``functions``: column expressions (message codec, rules, UTC time helpers).
- ``operators``: DataFrame transforms (enrichment, alerts, metrics, quality,
  per-car sequences, anomaly models, synthetic load data).
- ``streaming``: checkpointed streaming jobs built from the operators.
- ``plans``: named jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
