"""DuckDB SQL reference implementations of the queries in ``histories``."""

from anteroom.plans.shared_sql import FLAT_CTE, HEADS_CTE, HISTORY_CTE

_VERSIONS_WITH_DETAILS = """history
LEFT JOIN review_details review USING (item_type, id, version)
LEFT JOIN listing_details listing USING (item_type, id, version)"""

JOIN_SUBTYPE_HISTORY = f"""
WITH {HISTORY_CTE}
SELECT item_type, id, version, author_id, title, review.id IS NOT NULL AS has_review, subject_id, rating, aspects,
       listing.id IS NOT NULL AS has_listing, price, place.town AS town, place.district AS district
FROM {_VERSIONS_WITH_DETAILS}
"""

LATEST_VERSION_MATCHING = f"""
WITH {HISTORY_CTE}
SELECT item_type, id, max(version) AS latest,
       max(version) FILTER (state = 'approved') AS latest_approved,
       max(version) FILTER (state <> 'spam' AND rating >= 4) AS latest_well_rated,
       max(version) FILTER (state = 'approved' AND price < 100) AS latest_cheap
FROM {_VERSIONS_WITH_DETAILS}
GROUP BY ALL
"""

LIVE_VERSION_TIMELINE = f"""
WITH {HISTORY_CTE}
SELECT *, count(nullif(state, 'approved')) OVER (PARTITION BY item_type, id, live_version ORDER BY version)
          AS versions_waiting
FROM (SELECT item_type, id, version, state, lag(state) OVER record AS previous_state,
             max(if(state = 'approved', version, NULL)) OVER record AS live_version
      FROM history WINDOW record AS (PARTITION BY item_type, id ORDER BY version))
"""

PENDING_EDIT_CHANGES = f"""
WITH {HEADS_CTE}
SELECT item_type, id, live.version AS live_version, stage.version AS stage_version, stage.state AS stage_state,
       count(*) AS drafts, count(DISTINCT draft.author_id) AS draft_authors,
       stage.title IS DISTINCT FROM live.title AS title_changed, stage.body IS DISTINCT FROM live.body AS body_changed,
       length(coalesce(stage.body, '')) - length(coalesce(live.body, '')) AS length_change
FROM (FROM heads WHERE store = 'live') live
JOIN (FROM heads WHERE store = 'stage') stage USING (item_type, id)
JOIN history draft USING (item_type, id)
WHERE draft.version > live.version
GROUP BY ALL
"""

LIVE_RATING_SUMMARY = f"""
WITH {HEADS_CTE}
SELECT subject_id, count(*) AS reviews, count(*) FILTER (rating BETWEEN 1 AND 5) AS rated,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating, count(*) FILTER (top > version) AS with_newer_draft
FROM heads
JOIN review_details USING (item_type, id, version)
JOIN (SELECT item_type, id, max(version) AS top FROM revisions GROUP BY ALL) USING (item_type, id)
WHERE store = 'live' AND subject_id IS NOT NULL
GROUP BY ALL
"""

AUDIT_HISTORY_INTEGRITY = """
SELECT item_type, id, version, 'gap_before' AS finding FROM revisions
QUALIFY version::HUGEINT - lag(version, 1, 0) OVER (PARTITION BY item_type, id ORDER BY version) > 1
UNION ALL
SELECT item_type, id, version, 'edited_after_newer' FROM revisions r
WHERE EXISTS (FROM revisions newer WHERE newer.item_type = r.item_type AND newer.id = r.id
              AND newer.version > r.version AND newer.last_edited < r.last_edited)
UNION ALL
FROM (SELECT item_type, id, version, 'orphan_review' FROM review_details
      UNION ALL SELECT item_type, id, version, 'orphan_listing' FROM listing_details
      UNION ALL SELECT item_type, id, version, 'orphan_stage' FROM stage_copies
      UNION ALL SELECT item_type, id, version, 'orphan_live' FROM live_copies)
ANTI JOIN revisions USING (item_type, id, version)
"""

PRUNE_SUPERSEDED_VERSIONS = f"""
WITH {HISTORY_CTE}
SELECT item_type, id, max(version) AS stage_version, live_version,
       count(*) FILTER (live_version IS NULL OR version >= live_version) AS versions_kept,
       count(*) FILTER (version < live_version) AS versions_removed,
       coalesce(sum(strlen(body)) FILTER (version < live_version), 0)::BIGINT AS bytes_removed
FROM (SELECT *, max(if(state = 'approved', version, NULL)) OVER (PARTITION BY item_type, id) AS live_version
      FROM history)
GROUP BY ALL
"""

PURGE_OLD_SPAM = f"""
WITH {FLAT_CTE}, {HISTORY_CTE}
SELECT source, item_type, id, count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_left,
       max(version) FILTER (NOT gone) AS stage_version, arg_max(state, version) FILTER (NOT gone) AS stage_state
FROM (SELECT *, coalesce(state = 'spam' AND written < '2024-05-01', false) AS gone
      FROM (SELECT 'submissions' AS source, created AS written, * FROM flat
            UNION ALL BY NAME SELECT 'revisions' AS source, last_edited AS written, * FROM history))
GROUP BY ALL HAVING bool_or(gone)
"""
