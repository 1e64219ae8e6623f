-- Each airing's next and previous showing of the same programme; of several at once, its own channel's first.
WITH shown AS (
  SELECT broadcast_id, program_id, channel_id, stb_start_time AS start FROM epg_export_data
  WHERE changetypeex IS DISTINCT FROM 'D' AND program_id <> 0
), later AS (
  SELECT a.broadcast_id, b.broadcast_id AS id, b.channel_id, b.start
  FROM shown a JOIN shown b ON b.program_id = a.program_id AND b.start > a.start
  QUALIFY row_number() OVER (PARTITION BY a.broadcast_id ORDER BY b.start, b.channel_id <> a.channel_id, b.broadcast_id) = 1
), earlier AS (
  SELECT a.broadcast_id, b.broadcast_id AS id, b.channel_id, b.start
  FROM shown a JOIN shown b ON b.program_id = a.program_id AND b.start < a.start
  QUALIFY row_number() OVER (PARTITION BY a.broadcast_id ORDER BY b.start DESC, b.channel_id <> a.channel_id, b.broadcast_id) = 1
)
SELECT broadcast_id, later.id AS next_id, later.channel_id AS next_channel_id, later.start AS next_start,
       earlier.id AS previous_id, earlier.channel_id AS previous_channel_id, earlier.start AS previous_start
FROM shown LEFT JOIN later USING (broadcast_id) LEFT JOIN earlier USING (broadcast_id)
