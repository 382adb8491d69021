-- Accounts per normalised email domain.
WITH addresses AS (
    SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS address FROM shop_users
)
SELECT CASE WHEN strpos(address, '@') > 0 AND split_part(address, '@', -1) <> ''
            THEN split_part(address, '@', -1) END AS domain,
       CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(DISTINCT CASE WHEN address <> '' THEN address END) AS BIGINT) AS distinct_addresses
FROM addresses GROUP BY 1
