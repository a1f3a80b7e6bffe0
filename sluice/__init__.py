"""sluice: sensor readings, text and JSON documents as composable Spark jobs.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a function
of a session and a folder of tables) built from Spark SQL expressions, so
Catalyst can prune columns, push filters into the Parquet scan and plan
partial aggregation.  Stateful operators come in a batch form (windows,
grouping) and a Structured Streaming form (per-key state) that give the same
rows.

Subpackages:

* ``functions`` - Column expressions (parsing, tokenising, rendering, JSON).
* ``sources``   - table, text, collection, topic, socket and custom readers.
* ``operators`` - parsing, routing, keyed folds, word counts, documents, search.
* ``sinks``     - CSV, console, topic, SQL table, key-value hash, search index.
* ``streaming`` - per-key state functions and streaming jobs.
* ``plans``     - ready-made jobs over a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
