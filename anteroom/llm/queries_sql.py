"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, based on words rather than word hashes."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, NULL AS item, text, false AS is_item FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark)
), windows AS (
    SELECT item, least(len(words), 13) AS width,
           unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM places JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (doc_id) WHERE NOT is_item
"""

LINE_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, source, sha256(text) AS content, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE len(normal) > 0
), boilerplate AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS with_line, 20 AS allowed FROM lines
), runs AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
                 unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS run FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), by_run AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM runs) GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, text, len(words) AS n_words, coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
    FROM texts LEFT JOIN by_run USING (doc_id)
), depleted AS (
    SELECT *, hash(source, sha256(text)) AS page, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words
    FROM measured JOIN (
        SELECT doc_id, sum(len(normal)) AS lost FROM boilerplate WHERE with_line > allowed GROUP BY doc_id
    ) USING (doc_id)
    WHERE 2 * lost > n_words OR n_words - lost < 50
), shingled AS (
    SELECT page, source, base_failed, doc_id,
           list_distinct([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, n_words - 3)]) AS shingles
    FROM depleted QUALIFY doc_id = min(doc_id) OVER (PARTITION BY page)
), own_shingles AS (
    SELECT page FROM (SELECT page, source, unnest(shingles) AS shingle FROM shingled)
    QUALIFY count(*) OVER (PARTITION BY source, shingle) = 1
), sources AS (
    SELECT page, len(normal) AS taken,
           min({n_own: coalesce(n_own, 0), failed: base_failed, id: doc_id, page: page})
               OVER (PARTITION BY source, normal) AS claim
    FROM (SELECT DISTINCT doc_id, normal FROM boilerplate WHERE with_line > allowed) JOIN shingled USING (doc_id)
    LEFT JOIN (SELECT page, count(*) AS n_own FROM own_shingles GROUP BY page) USING (page)
), originals AS (
    SELECT page, first(claim ORDER BY taken DESC, claim).page AS original
    FROM (SELECT page, claim, sum(taken) AS taken FROM sources GROUP BY ALL) GROUP BY page
), near_copies AS (
    SELECT doc_id, base_failed FROM depleted WHERE page IN (
        SELECT unnest([mine.page, theirs.page])
        FROM originals JOIN shingled mine USING (page) JOIN shingled theirs ON theirs.page = original
        WHERE mine.page <> original AND 5 * len(list_intersect(mine.shingles, theirs.shingles))
                                        >= 4 * len(list_distinct(mine.shingles || theirs.shingles)))
), copied_lines AS (
    SELECT doc_id, normal, NOT base_failed AND content = first_value(content) OVER (
               PARTITION BY source, normal ORDER BY base_failed, doc_id) AS in_first
    FROM boilerplate JOIN near_copies USING (doc_id) WHERE with_line > allowed
    QUALIFY with_line - count(DISTINCT content) OVER (PARTITION BY source, normal) + 1 <= allowed
), spared AS (
    SELECT doc_id, normal FROM copied_lines QUALIFY bool_or(in_first) OVER (PARTITION BY doc_id)
), removed AS (
    SELECT doc_id, count(*) AS lost_lines, sum(len(normal)) AS lost_words
    FROM boilerplate ANTI JOIN spared USING (doc_id, normal) WHERE with_line > allowed GROUP BY doc_id
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeats FROM lines GROUP BY doc_id
), report AS (
    SELECT doc_id, n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(repeats, 0) AS n_dup_lines,
           n_repeat_words, base_failed,
           coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0)::BIGINT AS n_removed_words
    FROM measured LEFT JOIN by_line USING (doc_id) LEFT JOIN removed USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
       NOT base_failed AND 2 * n_removed_words <= n_words AND n_words - n_removed_words >= 50 AS kept,
       n_removed_lines, n_removed_words
FROM report
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), tokens AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place,
           sha256(string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM tokens QUALIFY place + 50 <= n_words
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM tokens ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN remaining USING (doc_id)
"""
