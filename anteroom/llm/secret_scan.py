"""Detect credentials and distinguish secrets leaked by a single owner from widely copied examples."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anteroom.llm.corpus import KEY, bind, document_key, stored_result
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.skew import lookup_join


class SecretRule(NamedTuple):
    """A detection rule: a regex, the capture group holding the credential, and the credential's minimum length."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Matches of these rules are always reported.
BASE_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
]

# Publicly documented token prefixes, JSON Web Tokens, passwords in URLs, and any long opaque string. These rules
# produce many false positives, so their matches are reported only if classified as live across the corpus.
HEURISTIC_RULES = [
    SecretRule(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{16,}",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url", r"://[^\s:/@]++:([^\s:/@]++)@", group=1, min_length=6),
    SecretRule("opaque", "[A-Za-z0-9+]{32,}"),
]

SECRET_RULES = BASE_RULES + HEURISTIC_RULES

# Common placeholder values used instead of real credentials.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your|passw|123456|abcdef|(.)\1{5}"


@stored_result
def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    max_owners: int = 2,
    max_repositories: int = 10,
) -> DataFrame:
    """Return one row per document and span that may contain a credential. The matched text is never stored.

    Each row contains the document key, ``doc_id``, the rule name (``kind``), the ``start`` and exclusive ``end`` of
    the full match in code points, and the credential's ``value_sha256``. ``n_owners`` and ``n_repositories`` count the
    distinct values of the ``owner`` and ``repository`` columns for that credential. The ``verdict`` is the first of
    these that applies:

    - ``example`` if it has more than ``max_owners`` owners, or multiple owners and more than ``max_repositories``
      repositories;
    - ``placeholder`` if it looks fake: short, low in character variety, all letters, all digits, or a common dummy value;
    - ``live`` if it has a single owner, regardless of repository count, and ``shared`` otherwise.

    Each rule yields its leftmost non-overlapping matches. Heuristic matches are reported only if they are live and not
    contained in another span. Null counts as one owner, and as one repository per owner. Duplicate rows count once.
    Null texts, empty texts and empty input produce no rows. Texts are scanned in full, and other columns are ignored.
    """
    ownership_cols = [
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
    ]
    candidates = materialize_to_disk(
        _candidates(docs.select(*document_key(), "doc_id", *ownership_cols, "text"))
    )
    ownership_counts = materialize_to_disk(
        candidates.filter("valid")
        .groupBy("value_sha256", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("value_sha256")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )
    verdict = f"""CASE
        WHEN n_owners > {max_owners} OR (n_owners > 1 AND n_repositories > {max_repositories}) THEN 'example'
        WHEN NOT looks_live THEN 'placeholder'
        WHEN n_owners = 1 THEN 'live'
        ELSE 'shared'
    END"""
    spans = lookup_join(
        materialize_to_disk(_locate_matches(candidates)),
        ownership_counts,
        ["value_sha256"],
        "inner",
        KEY,
    )
    return (
        spans.withColumn("verdict", F.expr(verdict))
        .filter(f"kind < {len(BASE_RULES)} OR (verdict = 'live' AND NOT enclosed)")
        .withColumn("kind", F.lit([rule.name for rule in SECRET_RULES])[F.col("kind")])
        .select(
            *KEY,
            "doc_id",
            "kind",
            "start",
            "end",
            "value_sha256",
            "n_owners",
            "n_repositories",
            "verdict",
        )
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Return every match with its rule index as ``kind``, replacing the raw value with its hash and ``looks_live``."""
    matches = texts.select(
        "*", F.inline(F.concat(*map(_extract_matches, SECRET_RULES)))
    )
    value = F.col("value")
    n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    looks_live = (
        (n_distinct_chars >= 7)
        & value.rlike("[A-Za-z]")
        & value.rlike("[^A-Za-z_.-]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
    )
    return matches.withColumns(
        {"value_sha256": F.sha2(value, 256), "looks_live": looks_live}
    ).drop("text", "value")


def _extract_matches(kind: SecretRule) -> Column:
    """Extract the matches of one rule.

    Spark does not return match positions, so ``advance`` records the offset of each match's end from the previous one's.
    """

    def build_match_struct(pair: Column, index: Column) -> Column:
        value = F.regexp_extract(pair["found"], kind.pattern, kind.group)
        return F.struct(
            F.lit(SECRET_RULES.index(kind)).alias("kind"),
            index.alias("number"),
            (F.length(pair["gap"]) + F.length(pair["found"])).alias("advance"),
            F.length(pair["found"]).alias("length"),
            value.alias("value"),
            (F.length(value) >= kind.min_length).alias("valid"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split("text", kind.pattern), 1, F.size(matches)),
        ).otherwise(matches)
        return F.zip_with(
            matches,
            gaps,
            lambda match, gap: F.struct(match.alias("found"), gap.alias("gap")),
        )

    matches = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(kind.pattern), 0
    )
    return F.transform(bind(matches, zip_with_gaps), build_match_struct)


def _locate_matches(candidates: DataFrame) -> DataFrame:
    """Return the valid matches with their positions, flagging those contained in another match as ``enclosed``."""
    offset_window = Window.partitionBy(*KEY, "kind").orderBy("number")
    containment_window = Window.partitionBy(KEY).orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.max("end").over(
        containment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(offset_window))
        .withColumn("start", F.expr("end - length"))
        .filter("valid")
        .withColumn("enclosed", F.coalesce(prev_max_end >= F.col("end"), F.lit(False)))
    )
