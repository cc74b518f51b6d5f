-- uses: one_batch
SELECT ['bsb_channel', 'bsb', 'channel', 'total'][grouping(bsb, channel) + 1] AS level,
       bsb, channel, count(*) AS row_count, count(*) FILTER (NOT good) AS rejected_count,
       rejected_count / row_count AS rejected_share
FROM (
    SELECT coalesce(bsb, '(missing)') AS bsb, coalesce(channel, '(missing)') AS channel, good
    FROM one_batch
)
GROUP BY CUBE (bsb, channel)
HAVING count(*) > 0
