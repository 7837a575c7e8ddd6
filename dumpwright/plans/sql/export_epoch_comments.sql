-- Stored comments with epoch-second timestamps, without the load time; a missing edit time is 0.
SELECT author, body,
       CAST(floor(epoch_us(created_utc) / 1000000) AS BIGINT) AS created_utc,
       coalesce(CAST(floor(epoch_us(edited) / 1000000) AS BIGINT), 0) AS edited,
       id, link_id, parent_id,
       CAST(floor(epoch_us(retrieved_on) / 1000000) AS BIGINT) AS retrieved_on,
       score, subreddit
FROM stored_comments
