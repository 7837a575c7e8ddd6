-- Stored submissions with epoch-second timestamps; a missing edit time is 0.
SELECT author,
       CAST(floor(epoch_us(created_utc) / 1000000) AS BIGINT) AS created_utc,
       domain,
       coalesce(CAST(floor(epoch_us(edited) / 1000000) AS BIGINT), 0) AS edited,
       id, is_self, num_comments, permalink,
       CAST(floor(epoch_us(retrieved_on) / 1000000) AS BIGINT) AS retrieved_on,
       score, selftext, stickied, subreddit, subreddit_id, title, url
FROM stored_submissions
