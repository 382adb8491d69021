-- Records whose payload is not one JSON object, with why.
WITH msgs AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS raw FROM event_messages
),
shaped AS (
    SELECT *, CASE WHEN raw IS NULL THEN 'null_value'
                   WHEN regexp_replace(raw, '\s', '', 'g') = '' THEN 'empty'
                   WHEN NOT json_valid(raw) THEN 'not_json'
                   WHEN CASE WHEN json_valid(raw) THEN json_type(raw) END = 'OBJECT' THEN 'object'
                   ELSE 'not_object' END AS reason
    FROM msgs
)
SELECT "partition", "offset", "timestamp", raw, reason FROM shaped WHERE reason <> 'object'
