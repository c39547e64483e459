WITH found AS (
    SELECT review_score < 3 AS low, list_distinct(regexp_extract_all(strip_accents(lower(
        coalesce(review_comment_title, '') || chr(10) || coalesce(review_comment_message, ''))), '[\p{L}\p{Nd}]+')) AS words
    FROM order_reviews),
worded AS (SELECT * FROM found WHERE len(words) > 0)
SELECT word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS other_reviews,
       100.0 * count(*) FILTER (low) / (SELECT nullif(count(*) FILTER (low), 0) FROM worded) AS low_rate,
       100.0 * count(*) FILTER (NOT low) / (SELECT nullif(count(*) FILTER (NOT low), 0) FROM worded) AS other_rate
FROM (SELECT low, unnest(words) AS word FROM worded) GROUP BY word
