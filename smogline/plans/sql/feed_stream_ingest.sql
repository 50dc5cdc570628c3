WITH {{feed_rows}}
SELECT * FROM streamed
