SELECT ticket_id, channel_id, requested_at, min(fetched_at) AS answered_at,
       (epoch_us(answered_at) - epoch_us(requested_at)) / 1e6 AS latency_s
FROM channel_requests LEFT JOIN api_responses
  ON endpoint = 'channels' AND status = 200 AND request_id = channel_id
 AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
GROUP BY ticket_id, channel_id, requested_at
