"""silverline: a bronze -> silver -> gold lakehouse toolkit on Spark.

The package is split by role:

* ``functions``  column expressions (lenient parsing, JSON decode/encode, UTC calendars)
* ``operators``  generic ``DataFrame -> DataFrame`` steps (dedup, grouping, top-k,
  sessions, merges, sketches)
* ``sources``    readers: source databases, lake layers, topics, config folders
* ``sinks``      writers: layer overwrites, snapshots, warehouse tables, topics, compaction
* ``streaming``  Structured Streaming jobs (bronze landing, streaming silver and gold)
* ``plans``      the retail domain composed from the pieces above
"""

__version__ = "0.1.0"
