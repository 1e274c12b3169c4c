"""tessera: ratings, shop and camera-frame analytics as composable Spark jobs.

Every public function takes DataFrames (or a session and a table folder) and
returns a lazy DataFrame, so Catalyst sees one plan per job.  Sub-packages:

* ``sources``   - readers for Parquet tables, raw text files, CSV exports and image folders
* ``functions`` - Column expressions (parsing, cohorts, genres, money, frame checks)
* ``operators`` - reusable DataFrame operators (grouped means, top-k, order statistics,
                  image processing over Arrow batches, idempotent sinks)
* ``plans``     - the analyses themselves
* ``streaming`` - Structured Streaming versions of the ingest and frame jobs
* ``jobs``      - one entry point per analysis, taking ``(spark, table_root)``
"""

__version__ = "0.1.0"
