-- Distinct Unicode lower case of the configured names; U+0130 lowers to 'i' + U+0307.
SELECT DISTINCT lower(replace(name, 'İ', 'i' || chr(775))) AS name_lc
FROM subreddit_allowlist
