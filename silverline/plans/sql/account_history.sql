SELECT p.user_id, p.email, p.signup_date, DATE '2025-06-30' AS valid_from,
       CASE WHEN u.user_id IS NULL OR u.email IS DISTINCT FROM p.email
                 OR u.signup_date IS DISTINCT FROM p.signup_date THEN DATE '2025-07-01' END AS valid_to
FROM shop_users_previous p LEFT JOIN shop_users u USING (user_id)
UNION ALL
SELECT u.user_id, u.email, u.signup_date, DATE '2025-07-01', NULL
FROM shop_users u LEFT JOIN shop_users_previous p USING (user_id)
WHERE p.user_id IS NULL OR u.email IS DISTINCT FROM p.email OR u.signup_date IS DISTINCT FROM p.signup_date
