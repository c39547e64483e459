WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE AS goes_on
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit
    FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered GROUP BY user_id, visit
