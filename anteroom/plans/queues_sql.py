"""DuckDB SQL reference implementations of the queries in ``queues``."""

from string import ascii_lowercase, ascii_uppercase

from anteroom.plans.shared_sql import (
    ENTRIES_CTE,
    VERSION_COMMAND_LOG,
    build_flat_replay_cte,
    build_heads_sql,
    build_version_replay_cte,
)

_QUEUE_ORDER = "menu_order, item_type, created NULLS FIRST, id"

_FAMILIES_CTE = """families AS (
    SELECT item_type AS head, item_type AS member FROM content_types
    UNION
    SELECT head, item_type FROM families JOIN content_types ON parent_type = member)"""


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _build_matches_cte(
    searches: str = "queue_searches",
    in_scope: str = "q.item_type = e.item_type",
    order: str = _QUEUE_ORDER,
) -> str:
    return f"""{ENTRIES_CTE},
searches AS (
    SELECT * REPLACE (greatest(coalesce(page, 0), 0)::BIGINT AS page),
           CASE WHEN state IS NULL THEN 'unapproved' WHEN state IN ('approved', 'unapproved') THEN state
                ELSE 'spam' END AS queue
    FROM {searches}),
matches AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY {order}) AS position
    FROM (SELECT search_id, page, q.item_type AS asked_type, e.*
          FROM searches q JOIN entries e ON e.queue = q.queue
          WHERE (q.item_type = 'All' OR {in_scope})
            AND (q.author_id IS NULL OR q.author_id = e.author_id)
            AND (coalesce(q.lang, '') = '' OR q.lang = e.lang)
            AND (coalesce(term, '') = '' OR contains({_ascii_lower_sql('body')}, {_ascii_lower_sql('term')})))),
served AS (FROM matches WHERE (position - 1) // 4 = page)"""


SERVE_QUEUE_PAGES = f"""
WITH {_build_matches_cte()}
SELECT search_id, position, queue, item_type, id, created, title
FROM served WHERE asked_type = item_type AND kind = 'flat'
"""

SERVE_VERSIONED_QUEUE_PAGES = f"""
WITH {_build_matches_cte()}
SELECT search_id, position, queue, item_type, id, version, title
FROM served WHERE asked_type = item_type AND kind = 'versioned'
"""

ALL_TYPES_QUEUE_PAGES = f"""
WITH {_build_matches_cte("(SELECT * REPLACE (NULL AS author_id, '' AS lang, '' AS term) FROM queue_searches)")}
SELECT search_id, position, queue, item_type, id, version FROM served WHERE asked_type = 'All'
"""

SERVE_FAMILY_QUEUE_PAGES = f"""
WITH RECURSIVE {_FAMILIES_CTE},
{_build_matches_cte(in_scope="(q.item_type, e.item_type) IN (FROM families)", order="created NULLS FIRST, item_type, id")}
SELECT search_id, position, queue, item_type, id, version, created, title FROM served
"""

QUEUE_PAGE_SUMMARY = f"""
WITH {_build_matches_cte()}
SELECT search_id, coalesce(found, 0) AS matches, page + 1 AS current_page, (coalesce(found, 0) + 3) // 4 AS total_pages,
       current_page > 1 AS has_prev, current_page < total_pages AS has_next
FROM searches LEFT JOIN (SELECT search_id, count(*) AS found FROM matches GROUP BY ALL) USING (search_id)
"""

SEARCH_IN_STATE = f"""
WITH {ENTRIES_CTE}
SELECT queue, item_type, id, version, created, author_id
FROM entries WHERE created >= '2024-03-01' AND (contains({_ascii_lower_sql('body')}, 'http://') OR author_id IS NULL)
"""

EXPORT_REVIEW_QUEUES = f"""
WITH {ENTRIES_CTE}
SELECT queue, row_number() OVER (PARTITION BY queue ORDER BY {_QUEUE_ORDER}) AS position,
       item_type, id, version, created, title
FROM entries
"""

QUEUE_ACTION_PATHS = f"""
WITH {ENTRIES_CTE},
actions(queue, action_order, queue_title, command, label) AS (VALUES
    ('approved', 1, 'Approved', 'unapprove', 'Unapprove'),
    ('approved', 2, 'Approved', 'isspam', 'Is Spam'),
    ('approved', 3, 'Approved', 'delete', 'Delete'),
    ('unapproved', 1, 'Waiting Moderation', 'approve', 'Approve'),
    ('unapproved', 2, 'Waiting Moderation', 'isspam', 'Is Spam'),
    ('unapproved', 3, 'Waiting Moderation', 'delete', 'Delete'),
    ('spam', 1, 'Spam', 'approve', 'Approve'),
    ('spam', 2, 'Spam', 'isham', 'Not Spam'),
    ('spam', 3, 'Spam', 'delete', 'Delete'))
SELECT queue, item_type, id, action_order, queue_title, command, label,
       item_type || '/' || id || '/' || queue || '/' || command AS path
FROM entries JOIN actions USING (queue)
"""

# Must follow a ``queued`` CTE containing the queue entries before and after the commands are applied.
_REFRESHED_PAGES_CTE = """paged AS (
    SELECT is_old, item_type, state AS queue, id,
           (row_number() OVER (PARTITION BY is_old, item_type, state ORDER BY created NULLS FIRST, id) - 1) // 4 AS page
    FROM queued),
shown AS (
    SELECT item_type, queue, page, if(bool_and(is_old), greatest(page - 1, 0), page) AS shown_page
    FROM paged GROUP BY item_type, queue, page HAVING bool_or(is_old))
SELECT s.item_type, s.queue, s.page, n.id, shown_page, o.id IS NULL AS is_new
FROM shown s
JOIN paged n ON NOT n.is_old AND n.item_type = s.item_type AND n.queue = s.queue AND n.page = shown_page
LEFT JOIN paged o ON o.is_old AND o.item_type = s.item_type AND o.queue = s.queue AND o.page = s.page AND o.id = n.id
"""

REFRESH_QUEUE_PAGES = f"""
WITH RECURSIVE {build_flat_replay_cte()},
queued AS (
    SELECT true AS is_old, item_type, id, created, state FROM flat
    UNION ALL SELECT false, item_type, id, created, state FROM survivors JOIN submissions USING (item_type, id)),
{_REFRESHED_PAGES_CTE}"""

REFRESH_VERSIONED_QUEUE_PAGES = f"""
WITH RECURSIVE {build_version_replay_cte(VERSION_COMMAND_LOG)},
decided AS (SELECT replayed.*, created FROM replayed JOIN revisions USING (item_type, id, version)),
queued AS (
    FROM (SELECT true AS is_old, * FROM {build_heads_sql("history")}
          UNION ALL BY NAME SELECT false AS is_old, * FROM {build_heads_sql("decided")})
    WHERE kind = 'versioned' AND (store = 'live' OR state <> 'approved')),
{_REFRESHED_PAGES_CTE}"""

QUEUE_BACKLOG_REPORT = f"""
WITH {ENTRIES_CTE},
queues AS (
    SELECT item_type, unnest(['approved', 'unapproved', 'spam']) AS queue
    FROM (SELECT item_type FROM content_types WHERE kind IN ('flat', 'versioned') UNION ALL SELECT NULL))
SELECT q.item_type, q.queue, count(id) AS entries, (count(id) + 3) // 4 AS pages,
       count(DISTINCT author_id) AS authors, min(created) AS oldest_created,
       count(*) FILTER (created < '2024-06-01') AS overdue
FROM queues q LEFT JOIN entries e ON e.queue = q.queue AND e.item_type = coalesce(q.item_type, e.item_type)
GROUP BY ALL
"""

TYPE_FAMILY_QUEUE_SIZES = f"""
WITH RECURSIVE {ENTRIES_CTE}, {_FAMILIES_CTE}
SELECT head AS item_type, count(DISTINCT member) AS family_types,
       count(*) FILTER (queue = 'approved') AS approved,
       count(*) FILTER (queue = 'unapproved') AS unapproved,
       count(*) FILTER (queue = 'spam') AS spam
FROM families LEFT JOIN entries ON entries.item_type = member
GROUP BY head
"""

SERVE_FIELD_SEARCH_PAGES = f"""
WITH {ENTRIES_CTE},
whole AS (
    SELECT * FROM entries
    LEFT JOIN review_details USING (item_type, id, version) LEFT JOIN listing_details USING (item_type, id, version)),
matches AS (
    SELECT * FROM whole, range(1, 8) AS searches(search_id)
    WHERE [item_type = 'Review' AND queue = 'unapproved' AND rating <= 2,
           item_type = 'Review' AND queue = 'approved' AND rating = 5 AND contains({_ascii_lower_sql("title")}, 'el'),
           item_type = 'Listing' AND queue = 'approved' AND price BETWEEN 20 AND 100 AND place.district <= 10,
           item_type = 'Listing' AND queue = 'spam' AND price > 500,
           item_type = 'Comment' AND queue = 'spam' AND client.agent = 'formfetch/0.3',
           item_type = 'ForumPost' AND queue = 'unapproved' AND contains({_ascii_lower_sql("title")}, 'zax'),
           item_type = 'Comment' AND queue = 'approved' AND contains(title, '_')][search_id])
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY created NULLS FIRST, id) AS position,
       (position - 1) // 4 AS page, (count(*) OVER (PARTITION BY search_id) + 3) // 4 AS total_pages,
       item_type, id, version, title, rating, price
FROM matches
"""
