"""DuckDB SQL reference implementations of the exact fits in ``learning``."""

from anteroom.plans.shared_sql import VERDICTS_CTE

LEARN_SPAM_THRESHOLDS = f"""
WITH {VERDICTS_CTE}
FROM (SELECT item_type, spam_threshold, count(*) AS labelled,
             count(*) FILTER (NOT is_spam AND spam_score >= spam_threshold) AS false_alarms,
             count(*) FILTER (is_spam AND (spam_score IS NULL OR spam_score < spam_threshold)) AS missed
      FROM judged JOIN (SELECT DISTINCT item_type, spam_score AS spam_threshold FROM judged
                        WHERE spam_score > 0 AND isfinite(spam_score)) USING (item_type)
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY item_type ORDER BY false_alarms + missed, spam_threshold DESC) = 1
"""

# Max-min formula for isotonic regression: the fitted value at score x is the maximum over low <= x
# of the minimum over high >= x of the spam rate in the score range [low, high].
CALIBRATE_SPAM_SCORES = f"""
WITH {VERDICTS_CTE},
levels AS (
    SELECT item_type, spam_score, count(*) AS labelled, count(*) FILTER (is_spam) AS spam_verdicts
    FROM judged WHERE isfinite(spam_score) GROUP BY ALL),
ranges AS (
    SELECT high.*, low.spam_score AS low_score,
           sum(high.spam_verdicts) OVER so_far / sum(high.labelled) OVER so_far AS rate
    FROM levels low JOIN levels high ON high.item_type = low.item_type AND high.spam_score >= low.spam_score
    WINDOW so_far AS (PARTITION BY low.item_type, low.spam_score ORDER BY high.spam_score))
SELECT item_type, spam_score, labelled, spam_verdicts, max(lowest_rate) AS spam_probability
FROM (SELECT *, min(rate) OVER (PARTITION BY item_type, low_score ORDER BY spam_score DESC) AS lowest_rate FROM ranges)
GROUP BY ALL
"""
