-- Silver accounts, every column but the processing stamp.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY email NULLS FIRST,
                                 signup_date NULLS FIRST) AS survivor_rank
    FROM shop_users
),
normalised AS (
    SELECT user_id, email, signup_date,
           lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS address
    FROM ranked WHERE survivor_rank = 1
)
SELECT user_id, email,
       CASE WHEN address <> '' THEN address END AS email_normalized,
       CASE WHEN strpos(address, '@') > 0 AND split_part(address, '@', -1) <> ''
            THEN split_part(address, '@', -1) END AS email_domain,
       signup_date, CAST(signup_date AS DATE) AS signup_day
FROM normalised
