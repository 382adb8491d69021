-- Per topic partition: offset range, count, gaps and arrival range.
WITH src AS (SELECT * FROM event_messages)
SELECT "topic", "partition", CAST(count(*) AS BIGINT) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM src GROUP BY "topic", "partition"
