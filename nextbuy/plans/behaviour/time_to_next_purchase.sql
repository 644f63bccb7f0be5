WITH visits AS (SELECT DISTINCT user_id, created_at::DATE AS day FROM purchases),
waits AS (
    SELECT CASE WHEN lag(day) OVER in_order IS NULL THEN 'first' ELSE 'repeat' END AS kind,
           (coalesce(lead(day) OVER in_order, max(day) OVER ()) - day)::INT AS days,
           lead(day) OVER in_order IS NULL AS is_open
    FROM visits WINDOW in_order AS (PARTITION BY user_id ORDER BY day)
),
counts AS (
    SELECT kind, days,
           (SELECT count(*) FROM waits longer WHERE longer.kind = w.kind AND longer.days >= w.days) AS n_waiting,
           count(*) FILTER (NOT is_open) AS n_completed, count(*) FILTER (is_open) AS n_open
    FROM waits w GROUP BY kind, days
)
SELECT *, 1 - product(1 - n_completed / n_waiting) OVER (PARTITION BY kind ORDER BY days) AS probability FROM counts
