"""The retail domain: silver and gold tables, reports and the jobs that write them.

Pure ``DataFrame -> DataFrame`` transforms:

* ``orders``     silver orders, daily sales, finer sales grains, quarantine, data quality
* ``events``     bronze decoding, silver events, engagement, funnels, sessions
* ``messages``   audits of raw topic records (malformed payloads, drift, offsets, lateness)
* ``customers``  reports joining orders, events and accounts
* ``estimates``  bounded-memory approximate reports

Jobs that read a folder of input tables, write layers and read them back:

* ``tables``       the input tables by name
* ``jobs``         silver/gold layer jobs and every report over the input tables
* ``lake_jobs``    config ingest, snapshots, refresh, warehouse publishing, streams
* ``steps``        one operator at a time over the input tables
* ``ingest``, ``refresh``, ``incremental``  the ingest, refresh and merge building blocks
* ``sql``          DuckDB SQL stating the expected result of jobs with a fixed output
"""
