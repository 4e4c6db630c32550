-- Fractions are cut to three digits before rounding, which cannot change a half-up result.
WITH split AS (
  SELECT file_id, line_no,
         CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){19}')
              THEN [nullif(CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"') ELSE t END, '')
                    FOR t IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS f
  FROM rating_uploads
  WHERE line_no > 1
), numbers AS (
  SELECT *, [CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?')
                  THEN try_cast(regexp_replace(t, '(\.[0-9]{3})[0-9]+', '\1') AS DECIMAL(30, 3)) END FOR t IN f] AS n
  FROM split
), typed AS (
  SELECT file_id, line_no, f,
         try_cast(round(n[1]) AS BIGINT) AS rider_id,
         try_cast(round(n[2]) AS BIGINT) AS cluster_id,
         f[3] AS city,
         CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[4] >= '0001'
              THEN try_cast(f[4] AS DATE) END AS date,
         try_cast(round(n[5]) AS INT) AS attendance_status,
         try_cast(round(n[6]) AS INT) AS total_hours,
         try_cast(round(n[7], 2) AS DECIMAL(5, 2)) AS order_per_hour,
         try_cast(round(n[8]) AS INT) AS n_order_count,
         try_cast(round(n[9]) AS INT) AS ecom_orders,
         try_cast(round(n[10]) AS INT) AS bb_orders,
         try_cast(round(n[11]) AS INT) AS pharmacy_orders,
         try_cast(round(n[12]) AS INT) AS other_orders,
         try_cast(round(n[13], 2) AS DECIMAL(5, 2)) AS delivery_sla,
         try_cast(round(n[14], 2) AS DECIMAL(5, 2)) AS percent_delivery_sla,
         try_cast(round(n[15]) AS INT) AS tickets_count,
         try_cast(round(n[16], 2) AS DECIMAL(5, 2)) AS score,
         try_cast(round(n[17]) AS INT) AS count,
         try_cast(round(n[18], 2) AS DECIMAL(5, 2)) AS weighted_score,
         try_cast(round(n[19], 2) AS DECIMAL(5, 2)) AS rating
  FROM numbers
), loadable AS (
  SELECT * EXCLUDE (f, parsed)
  FROM (SELECT *, [UNPACK(COLUMNS(* EXCLUDE (file_id, line_no, f))::VARCHAR)] AS parsed FROM typed)
  WHERE list_count(parsed) = list_count(f) AND list_count(parsed[1:4]) = 4
)
SELECT file_id, line_no, rider_id IS NOT NULL AS accepted, loadable.* EXCLUDE (file_id, line_no)
FROM split
LEFT JOIN loadable USING (file_id, line_no)
