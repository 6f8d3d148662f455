WITH RECURSIVE edges AS MATERIALIZED (
    SELECT lower("user") AS source, lower(regexp_extract(text_status, '^RT @(\w+):', 1)) AS target,
           count(DISTINCT tweet_id) AS weight,
           weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM landed_posts
    WHERE tweet_id IS NOT NULL AND target <> '' AND source <> target
    GROUP BY source, target
), handles AS MATERIALIZED (
    SELECT handle, sum(weight)::BIGINT AS reposts_received, count(*) OVER () AS n
    FROM (SELECT source AS handle, 0 AS weight FROM edges
          UNION ALL SELECT target, weight FROM edges)
    GROUP BY handle
), scores AS (
    SELECT 0 AS iteration, handle, 1 / n AS score FROM handles
    UNION ALL
    SELECT (SELECT max(iteration) + 1 FROM scores), handle,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + (
               SELECT coalesce(sum(score), 0)
               FROM scores
               WHERE scores.handle NOT IN (SELECT source FROM edges)) / n)
    FROM handles
    LEFT JOIN (
        SELECT target AS handle, sum(score * share) AS inflow
        FROM edges JOIN scores ON source = scores.handle
        GROUP BY target
    ) USING (handle)
    WHERE (SELECT max(iteration) FROM scores) < 20
)
SELECT handle, reposts_received, score FROM handles JOIN scores USING (handle) WHERE iteration = 20
