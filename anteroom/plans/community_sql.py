"""DuckDB SQL reference implementations of the queries in ``community``."""

from anteroom.plans.shared_sql import FLAT_CTE, HEADS_CTE

AUTHOR_TRACK_RECORD = f"""
WITH {FLAT_CTE}, {HEADS_CTE}
SELECT author_id, count(*) FILTER (state = 'approved') AS approved,
       count(*) FILTER (state = 'unapproved') AS unapproved,
       count(*) FILTER (state = 'spam') AS spam, count(*) FILTER (state = 'spam') / count(*) AS spam_share,
       (SELECT count(*) FROM heads WHERE store = 'live' AND heads.author_id = c.author_id) AS live_records,
       max(active) AS last_active
FROM (SELECT author_id, state, created AS active FROM flat
      UNION ALL SELECT author_id, state, last_edited FROM history) c
WHERE author_id IS NOT NULL
GROUP BY author_id
"""

QUEUE_WITH_AUTHOR_HISTORY = f"""
WITH {FLAT_CTE}
SELECT w.item_type, w.id, w.author_id,
       count(*) FILTER (e.state = 'approved') AS earlier_approved,
       count(*) FILTER (e.state = 'unapproved') AS earlier_unapproved,
       count(*) FILTER (e.state = 'spam') AS earlier_spam,
       max(e.created) FILTER (e.state = 'spam') AS last_spam_at
FROM flat w LEFT JOIN flat e ON e.author_id = w.author_id AND e.created < w.created
WHERE w.state = 'unapproved'
GROUP BY ALL
"""

BAN_SPAM_AUTHORS = f"""
WITH {FLAT_CTE}
SELECT item_type, id, author_id, state AS old_state, s AS spam_score, 0::DOUBLE AS moderation_score,
       state <> 'spam' AS state_changed
FROM flat
WHERE author_id IN (SELECT author_id FROM flat GROUP BY author_id
                    HAVING count(*) FILTER (state = 'spam') >= 3 AND avg((state = 'spam')::INT) > 0.5)
"""

SPAM_AUTHOR_RINGS = f"""
WITH RECURSIVE {FLAT_CTE},
spam AS (
    SELECT author_id, nullif(client.address, '') AS address FROM flat WHERE state = 'spam' AND author_id IS NOT NULL),
links AS (SELECT DISTINCT a.author_id AS member, b.author_id AS partner FROM spam a JOIN spam b USING (address)),
reached AS (
    SELECT author_id AS origin, author_id AS member FROM spam
    UNION
    SELECT origin, partner FROM reached JOIN links USING (member) WHERE origin < partner),
members AS (SELECT member AS author_id, min(origin) AS ring_id FROM reached GROUP BY ALL)
SELECT author_id, ring_id, ring_authors, ring_spam
FROM members JOIN (SELECT ring_id, count(DISTINCT author_id) AS ring_authors, count(*) AS ring_spam
                   FROM members JOIN spam USING (author_id) GROUP BY ALL) USING (ring_id)
"""

LATEST_APPROVED_PER_TOPIC = f"""
WITH {FLAT_CTE}
SELECT topic_id,
       (row_number() OVER (PARTITION BY topic_id ORDER BY created DESC NULLS LAST, item_type, id))::INT AS position,
       item_type, id, created, title, count(*) OVER (PARTITION BY topic_id) AS approved_total
FROM flat WHERE state = 'approved' AND topic_id IS NOT NULL
QUALIFY position <= 4
"""

VISIBLE_REPLY_TREES = f"""
WITH RECURSIVE {FLAT_CTE},
visible AS (
    SELECT item_type, id, id AS root_id, 0::BIGINT AS depth FROM flat WHERE state = 'approved' AND parent_id IS NULL
    UNION ALL
    SELECT reply.item_type, reply.id, root_id, depth + 1
    FROM visible JOIN flat reply ON reply.item_type = visible.item_type AND reply.parent_id = visible.id
    WHERE state = 'approved')
SELECT *, count(*) OVER (PARTITION BY item_type, root_id) AS tree_size FROM visible
"""

CASCADE_DELETE_REPLIES = """
WITH RECURSIVE targets AS (FROM commands WHERE command = 'delete'),
others AS (FROM submissions ANTI JOIN targets USING (item_type, id)),
removed AS (
    SELECT item_type, id, id AS cause_id, 0::BIGINT AS distance FROM submissions SEMI JOIN targets USING (item_type, id)
    UNION ALL
    SELECT reply.item_type, reply.id, cause_id, distance + 1
    FROM removed JOIN others reply ON reply.item_type = removed.item_type AND reply.parent_id = removed.id)
FROM removed
"""

ERASE_ACCOUNTS = f"""
WITH {HEADS_CTE},
closed AS (SELECT DISTINCT author_id AS account FROM ({BAN_SPAM_AUTHORS})),
details AS (
    SELECT author_id
    FROM (FROM review_details UNION ALL BY NAME FROM listing_details) JOIN revisions USING (item_type, id, version)),
lives AS (
    SELECT author_id, EXISTS (
        FROM history h ANTI JOIN closed ON h.author_id = account
        WHERE h.item_type = heads.item_type AND h.id = heads.id AND h.state = 'approved') AS survives
    FROM heads WHERE store = 'live')
SELECT account AS user_id,
       (SELECT count(*) FROM submissions WHERE author_id = account) AS submissions_removed,
       (SELECT count(*) FROM revisions WHERE author_id = account) AS versions_removed,
       (SELECT count(*) FROM details WHERE author_id = account) AS details_removed,
       (SELECT count(DISTINCT vote_id) FROM user_votes v WHERE v.user_id = account) AS votes_removed,
       (SELECT count(*) FROM lives WHERE author_id = account AND survives) AS live_fell_back,
       (SELECT count(*) FROM lives WHERE author_id = account AND NOT survives) AS live_withdrawn
FROM closed
"""
