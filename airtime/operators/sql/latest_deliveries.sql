-- Last delivery per channel name and partner: highest trace id, then latest, then ack I before P before NULL.
WITH deliveries AS (SELECT DISTINCT channel_name, partner, traceid, created, ack FROM epg_export_to_ott_trace),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_name, partner
                               ORDER BY traceid DESC, created DESC,
                                        CASE ack WHEN 'I' THEN 2 WHEN 'P' THEN 1 ELSE 0 END DESC) AS rn
  FROM deliveries
)
SELECT channel_name, partner, traceid, created, ack FROM ranked WHERE rn = 1
