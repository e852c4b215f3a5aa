"""rillet: streaming and batch ETL for player-score records on Apache Spark.

The library is a set of plain functions over DataFrames.  Every transform takes
and returns a DataFrame, so the same code runs on a batch table and on a
Structured Streaming input.  Planning, shuffles, state and recovery are left to
Spark; the caller owns the SparkSession.

Subpackages:

* ``functions``  - Column expressions: line parsing, UTF-8 handling, JSON and
  text encodings, seeded draws.
* ``sources``    - message topics (Kafka or Kafka-shaped record folders),
  landed line files, database tables, seeded generators.
* ``sinks``      - topics, databases, text folders and batch-keyed tables.
* ``operators``  - record transforms, running totals, changelogs, topic
  health reports, sketches and user-function operators.
* ``streaming``  - long-running Structured Streaming jobs built from the above.
* ``plans``      - ready-made jobs that read the standard tables of a folder
  and return one result DataFrame each.
"""

__version__ = "0.1.0"
