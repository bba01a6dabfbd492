"""Build training examples from a ``labels`` table with 0/1 ``quality`` and ``toxic`` flags for some documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.llm.corpus import sample_per_label
from anteroom.llm.domains import EXAMPLES_PER_DOMAIN, DomainModel, fit_domains
from anteroom.scale.lineage import materialize_to_disk, parked_and_counted
from anteroom.scale.sieve import BloomFilter
from anteroom.scale.skew import get_max_broadcast_rows, broadcast_or_salted_join

JUNK = "junk"


def get_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of documents labelled high-quality and non-toxic.

    Texts are shuffled only if there are too many trusted ids to broadcast.
    """
    trusted_ids = (
        _resolve_labels(docs, labels)
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    trusted_ids, (n_trusted,) = parked_and_counted(trusted_ids, "true")
    texts = docs.select("doc_id", "text")
    if n_trusted <= get_max_broadcast_rows(docs.sparkSession):
        return texts.join(F.broadcast(trusted_ids), "doc_id")
    return _join_labels(texts, trusted_ids)


def fit_language_mixture(
    docs: DataFrame,
    labels: DataFrame,
    junk_weight: float = 0.02,
    exponent: float = 0.7,
    examples_per_domain: int = EXAMPLES_PER_DOMAIN,
) -> tuple[DomainModel, dict[str, float]]:
    """Fit a domain model on the labelled documents and return it with the target mixture weights.

    High-quality documents use their ``lang`` as the domain; low-quality ones go to ``junk``, which gets
    ``junk_weight``. The remaining weight is split across languages in proportion to their labelled document counts
    raised to ``exponent``, which upweights low-resource languages. The model is trained on at most
    ``examples_per_domain`` documents per domain.
    """
    domain = F.expr(f"CASE quality WHEN 1 THEN lang WHEN 0 THEN '{JUNK}' END")
    labelled = _join_labels(
        docs.select("doc_id", "lang"), _resolve_labels(docs, labels)
    ).select("doc_id", domain.alias("label"))
    # Sample ids before reading any text.
    sampled_ids = sample_per_label(labelled, "doc_id", examples_per_domain).selectExpr(
        "doc_id", "label AS domain"
    )
    examples = materialize_to_disk(
        broadcast_or_salted_join(
            docs.select("doc_id", "text"), sampled_ids, ["doc_id"], "inner", ["text"]
        )
    )
    model = fit_domains(examples, examples_per_domain)
    language_docs = labelled.filter(
        F.col("label").isin([name for name in model.domains if name != JUNK])
    )
    smoothed_counts = {
        language: count**exponent
        for language, count in sorted(language_docs.groupBy("label").count().collect())
    }
    weights = {
        language: (1 - junk_weight) * count / sum(smoothed_counts.values())
        for language, count in smoothed_counts.items()
    }
    return model, weights | ({JUNK: junk_weight} if JUNK in model.domains else {})


def _resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate labels by ``doc_id``, resolving conflicts to the lowest quality and highest toxicity."""
    doc_id_col = (
        F.col("doc_id").cast(docs.select("doc_id").schema[0].dataType).alias("doc_id")
    )
    return labels.groupBy(doc_id_col).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return BloomFilter(labels, ["doc_id"]).filter(docs).join(labels, "doc_id")
