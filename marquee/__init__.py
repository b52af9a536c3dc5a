"""Incremental search-document pipelines for a film catalogue, as Spark jobs.

The library turns five relational source tables (films, persons, genres and the
two link tables between them) into three collections of nested search
documents (movies, genres, persons), finds which documents a change in the
sources affects, rebuilds and validates only those, upserts them into versioned
index tables, keeps resumable per-feed cursors, and derives term tables with
the English and Russian analysis chain the indexes declare.

Layout:

* ``sources``   -- readers with fixed schemas (catalogue, index log, sync state)
* ``functions`` -- column expressions and small per-token helpers
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``sinks``     -- versioned table storage and bulk-action export
* ``plans``     -- the jobs, each a function of ``(spark, base_dir)``
* ``streaming`` -- the continuous, restartable catalogue sync
"""

__version__ = "0.1.0"
