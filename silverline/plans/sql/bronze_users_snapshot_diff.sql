SELECT coalesce(o.user_id, n.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.email AS old_email, n.email AS new_email,
       o.signup_date AS old_signup_date, n.signup_date AS new_signup_date
FROM shop_users_previous o FULL JOIN shop_users n ON o.user_id = n.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL
   OR o.email IS DISTINCT FROM n.email OR o.signup_date IS DISTINCT FROM n.signup_date
