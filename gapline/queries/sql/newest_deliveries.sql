SELECT * EXCLUDE (feed_id), feed_id
FROM price_feed
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC, feed_id DESC) = 1
