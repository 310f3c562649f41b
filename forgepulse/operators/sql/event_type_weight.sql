SELECT event_id, event_type, coalesce(weight, 1) AS weight
FROM filed LEFT JOIN event_weights USING (event_type)
