SELECT dt, status, count(*) AS cnt, round(10000 * cnt / sum(cnt) OVER (PARTITION BY dt)) / 100 AS pct
FROM spark_parser_status
GROUP BY dt, status
