-- Each distinct amount text with its parsed double.
WITH texts AS (
    SELECT DISTINCT amount AS amount_text, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS t FROM shop_orders
)
SELECT amount_text,
       CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t AS DOUBLE)
            WHEN regexp_matches(lower(t), '^[+-]?nan$') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_matches(lower(t), '^\+?inf(inity)?$') THEN CAST('Infinity' AS DOUBLE)
            WHEN regexp_matches(lower(t), '^-inf(inity)?$') THEN CAST('-Infinity' AS DOUBLE) END AS amount
FROM texts
