"""keyflow: keyed event cleaning, routing and aggregation on Spark.

Layers, from small to large:

* ``keyflow.functions`` - Column expressions (text rules, JVM number parsing,
  report lines, JSON records and strict JSON decoding).
* ``keyflow.operators`` - DataFrame -> DataFrame operators built from those
  expressions; they work on batch tables and streaming DataFrames alike.
* ``keyflow.sources`` - declared schemas and readers for topic tables, state
  snapshots and Kafka topics.
* ``keyflow.plans`` - named batch queries over a folder of tables, each with
  reference SQL used by the tests.
* ``keyflow.streaming`` - the long-running jobs: checkpointed state,
  idempotent sinks, state snapshots and resume from saved state.

``python -m keyflow`` runs any named query or job from the command line.
"""
