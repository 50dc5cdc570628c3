WITH {{feed_rows}}
SELECT * FROM records
