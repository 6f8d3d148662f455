-- The true figures that the daily sketches estimate.
WITH shares AS (FROM {{timed_posts}} WHERE artist <> '' AND user_id IS NOT NULL)
SELECT days.artist, days.day, count(DISTINCT user_id) AS users_7d
FROM (SELECT DISTINCT artist, day FROM shares) AS days
JOIN shares ON shares.artist = days.artist AND days.day - shares.day BETWEEN 0 AND 6
GROUP BY ALL
