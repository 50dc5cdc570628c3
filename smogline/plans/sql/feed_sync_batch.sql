WITH {{feed_rows}}
SELECT * FROM synced
