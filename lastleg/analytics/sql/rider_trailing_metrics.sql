-- uses: rider_day_scores
SELECT rider_id, date,
       (count(*) OVER week)::INT AS days_7,
       sum(n_order_count) OVER week AS volume_7,
       (sum(tickets_count) OVER week)::BIGINT AS tickets_7,
       sum(delivery_sla) OVER week / nullif(volume_7, 0) AS on_time_share_7,
       (count(*) OVER month)::INT AS days_30,
       sum(n_order_count) OVER month AS volume_30,
       (sum(tickets_count) OVER month)::BIGINT AS tickets_30,
       sum(delivery_sla) OVER month / nullif(volume_30, 0) AS on_time_share_30
FROM rider_day_scores
WINDOW week AS (PARTITION BY rider_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
       month AS (PARTITION BY rider_id ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)
