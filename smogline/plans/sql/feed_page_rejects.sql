WITH {{feed_rows}}
SELECT page_id, station_id, fetched_at, 'unparsable' AS reason FROM pages WHERE recs IS NULL
