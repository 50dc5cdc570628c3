WITH {{feed_rows}}
SELECT * FROM feed
