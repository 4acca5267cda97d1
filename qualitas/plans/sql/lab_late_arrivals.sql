SELECT test_code, CAST(date_trunc('month', collected_at) AS DATE) AS collected_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE received_at > collected_at + INTERVAL 72 HOUR) AS BIGINT) AS late_rows,
       max(epoch_us(received_at) - epoch_us(collected_at)) / 3600000000.0 AS max_delay_hours,
       count(*) FILTER (WHERE received_at > collected_at + INTERVAL 72 HOUR) / count(*) * 100.0 AS late_share
FROM lab_results GROUP BY ALL
