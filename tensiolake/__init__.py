"""tensiolake: Spark jobs that turn raw hypertension encounter extracts into
analysis-ready and ML-ready tables.

Layers:

* ``sources``   - readers for the raw extracts, catalog workbooks and stored tables,
                  and the sinks that write, upsert and export them.
* ``functions`` - column expressions for parsing text values, recoding and banding.
* ``operators`` - reusable DataFrame operators: catalog lookups, per-encounter rollups,
                  per-patient history windows, co-occurrence pairs and sketches.
* ``plans``     - the Bronze, Silver and Gold jobs and the reports built on them.
* ``streaming`` - Structured Streaming jobs that keep Silver and patient tables current.
* ``jobs``      - one ``(spark, source_dir) -> DataFrame`` entry point per job.
"""

__version__ = "0.1.0"
