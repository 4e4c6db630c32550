-- uses: rider_day_scores
WITH weeks AS (
  SELECT rider_id, date_trunc('week', date)::DATE AS week_start,
         map_from_entries(list((isodow(date), score))) AS scores,
         map_from_entries(list((isodow(date), attendance_status))) AS statuses,
         sum(n_order_count) AS volume, sum(tickets_count) AS tickets, sum(delivery_sla) AS credit
  FROM rider_day_scores
  GROUP BY ALL
)
SELECT rider_id, week_start,
       array_to_string([CASE WHEN statuses[d] IS NULL THEN '-'
                             WHEN statuses[d] = 0 THEN 'P'
                             WHEN statuses[d] IN (2, 4) THEN 'A'
                             WHEN statuses[d] IN (1, 3, 5) THEN 'O'
                             ELSE '?' END FOR d IN range(1, 8)], '') AS pattern,
       scores[1] AS score_mon, scores[2] AS score_tue, scores[3] AS score_wed, scores[4] AS score_thu,
       scores[5] AS score_fri, scores[6] AS score_sat, scores[7] AS score_sun,
       volume AS n_order_count, tickets::BIGINT AS tickets_count, credit / nullif(volume, 0) AS on_time_share
FROM weeks
