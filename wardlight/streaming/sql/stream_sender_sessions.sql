WITH gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY sender ORDER BY sent_at) AS gap
    FROM bundle_lines
    WHERE sent_at IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (gap > 7200000000) OVER (PARTITION BY sender ORDER BY sent_at) AS session FROM gaps
)
SELECT sender, make_timestamp(epoch_us(min(sent_at))) AS first_sent,
       make_timestamp(epoch_us(max(sent_at))) AS last_sent, count(*) AS line_count,
       make_timestamp(epoch_us(max(arrived_at))) AS last_arrived
FROM sessions
GROUP BY sender, session
