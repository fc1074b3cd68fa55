"""perfroll: continuous one-minute rollups of web-page timings on Spark.

Raw browser timings (paint and input delays in milliseconds) are rolled up per
series ``(env, service_name, city, page)`` and minute into extremes and a
mergeable relative-error quantile sketch.  Around the rollup the package keeps
append-only raw tables and a keyed rollup table in Parquet, assigns range
shards, expires and compacts them, and generates synthetic load.

Sub-packages:

* ``functions``  - column expressions: validity masks, time bins, the sketch.
* ``operators``  - DataFrame -> DataFrame building blocks (rollup, merges, reports).
* ``sources``    - table layout, scans, appends, upserts, catalog parsing, synthetic rows.
* ``plans``      - named jobs taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming``  - standing rollups and streaming ingest on Structured Streaming.
"""

__version__ = "0.1.0"
