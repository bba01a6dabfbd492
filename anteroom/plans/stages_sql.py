"""DuckDB SQL equivalents of the queries in ``stages``."""

from anteroom.plans.shared_sql import (
    FLAT_CTE,
    HEADS_CTE,
    HISTORY_CTE,
    build_heads_sql,
    scored,
)

_COPIES_CTE = f"""copies AS (
    SELECT 'stage' AS store, * FROM {scored('stage_copies')}
    UNION ALL SELECT 'live', * FROM {scored('live_copies')})"""

ENABLE_VERSIONING = f"""
WITH {FLAT_CTE}
SELECT store, item_type, id, 1::BIGINT AS version, created AS last_edited, title, spam_score, moderation_score
FROM (SELECT *, unnest(['history', 'stage', 'live']) AS store FROM flat)
WHERE store <> 'live' OR state = 'approved'
"""

RECONCILE_STAGES = f"""
WITH {HEADS_CTE}
SELECT store, item_type, id, version, state, last_edited, author_id, title, body, spam_score, moderation_score
FROM heads
"""

RECONCILE_CHANGED = f"""
WITH {HEADS_CTE}, {_COPIES_CTE},
quiet AS (
    SELECT item_type, id FROM revisions GROUP BY item_type, id
    HAVING count(*) FILTER (last_edited < '2024-05-01') = count(*))
SELECT store, item_type, id, version, title, spam_score, moderation_score, refreshed
FROM (SELECT *, true AS refreshed FROM heads ANTI JOIN quiet USING (item_type, id)
      UNION ALL BY NAME SELECT *, false AS refreshed FROM copies SEMI JOIN quiet USING (item_type, id))
"""

_CONTENT_COLUMNS = (
    "(created, last_edited, author_id, lang, title, body, spam_score, moderation_score)"
)

REPAIR_STORED_STAGES = f"""
WITH {HEADS_CTE}, {_COPIES_CTE}
SELECT store, item_type, id,
       CASE WHEN stored.version IS NULL THEN 'insert'
            WHEN wanted.version IS NULL THEN 'delete'
            WHEN stored.version <> wanted.version THEN 'replace'
            WHEN stored.content IS DISTINCT FROM wanted.content THEN 'refresh' END AS action,
       stored.version AS stored_version, wanted.version AS wanted_version
FROM (SELECT *, {_CONTENT_COLUMNS} AS content FROM heads) AS wanted
FULL JOIN (SELECT *, {_CONTENT_COLUMNS} AS content FROM copies) AS stored USING (store, item_type, id)
WHERE action IS NOT NULL
"""

PUBLISH_STAGED_VERSIONS = f"""
WITH {HISTORY_CTE},
published AS (FROM history SEMI JOIN stage_copies USING (item_type, id, version) WHERE state = 'approved')
SELECT item_type, id, version, title, spam_score, moderation_score, change
FROM (SELECT *, 'inserted' AS change FROM published ANTI JOIN live_copies USING (item_type, id)
      UNION ALL BY NAME SELECT *, 'replaced' AS change FROM published SEMI JOIN live_copies USING (item_type, id)
      UNION ALL BY NAME
      SELECT *, 'kept' AS change FROM {scored('live_copies')} ANTI JOIN published USING (item_type, id))
"""

READ_VERSIONED_VIEWS = f"""
SELECT view_name, item_type, id, version, created, title
FROM (SELECT 'approved' AS view_name, * FROM live_copies
      UNION ALL BY NAME SELECT 'any' AS view_name, * FROM stage_copies
      UNION ALL BY NAME
      SELECT 'approved_if_latest' AS view_name, live.*
      FROM live_copies live LEFT JOIN stage_copies stage USING (item_type, id) WHERE stage.version <= live.version
      UNION ALL BY NAME
      SELECT if(state = 'spam', 'spam', 'unapproved') AS view_name, stage.*
      FROM {scored('stage_copies')} stage LEFT JOIN live_copies live USING (item_type, id)
      WHERE live.version IS NULL OR stage.version > live.version)
"""

VERSION_FLAGS = """
SELECT item_type, id, stage.version AS stage_version, live.version AS live_version,
       live.version IS NOT NULL AS has_approved_version,
       stage.version IS NOT NULL AND (live.version IS NULL OR stage.version > live.version) AS has_unapproved_version
FROM stage_copies stage FULL JOIN live_copies live USING (item_type, id)
"""

RECONCILE_SUBTYPE_STAGES = f"""
WITH {HISTORY_CTE},
reviews AS (SELECT *, true AS found FROM review_details WHERE item_type IN ('Review', 'VerifiedReview')),
whole AS (
    SELECT * FROM history
    LEFT JOIN reviews USING (item_type, id, version)
    LEFT JOIN (FROM listing_details WHERE item_type = 'Listing') USING (item_type, id, version)
    WHERE found OR item_type NOT IN ('Review', 'VerifiedReview'))
SELECT store, item_type, id, version, state, title, subject_id, rating, aspects, price, place.town, place.district
FROM {build_heads_sql("whole")}
"""
