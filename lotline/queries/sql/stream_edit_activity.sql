SELECT make_timestamp(epoch_us(edited_at))::DATE AS edit_day, edit_kind, count() AS deliveries,
    count(DISTINCT edit_id) AS edits, count(DISTINCT edit_id) FILTER (delay > 3600) AS late_edits,
    floor(max(delay))::BIGINT AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(edited_at)) / 1e6 AS delay FROM address_edits)
GROUP BY ALL
