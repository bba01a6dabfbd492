"""Corpus operators exposed as queries with a ``(spark, folder)`` signature.

The queries read the ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` tables in full and return
digests in place of long values. ``queries_sql`` has SQL equivalents of the exact queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.llm.corpus import KEY, document_key, words
from anteroom.llm.decontamination import contamination
from anteroom.llm.hard_negatives import mine_hard_negatives
from anteroom.llm.importance import resample_by_importance
from anteroom.llm.labelled import fit_language_mixture, get_trusted_documents
from anteroom.llm.languages import fit_languages, identify_languages
from anteroom.llm.licenses import find_licenses
from anteroom.llm.main_text import extract_main_text
from anteroom.llm.mixing import mixture_rates
from anteroom.llm.near_duplicates import duplicate_classes
from anteroom.llm.quality_rules import quality_report
from anteroom.llm.repeats import remove_repeats
from anteroom.llm.secret_scan import BASE_RULES, SECRET_RULES, find_secrets
from anteroom.llm.sharding import write_shards
from anteroom.llm.whitening import whiten
from anteroom.scale.lineage import new_scratch_path
from anteroom.sources.site import Site


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-grams shared with a benchmark item, and flag it at a 5% threshold."""
    site = Site(spark, folder)
    return contamination(site.table("documents"), site.table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items"), ",").alias("items_sha256"),
        "contaminated",
        "n_near_matches",
    )


def document_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text and return each document's shard."""
    sharded_df = write_shards(
        Site(spark, folder).table("documents"), output or new_scratch_path(spark)
    )
    return sharded_df.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute size-preserving sampling rates that downsample low-quality text and upsample low-resource languages."""
    site = Site(spark, folder)
    docs = site.table("documents")
    model, weights = fit_language_mixture(docs, site.table("labels"))
    return mixture_rates(docs, model, weights).selectExpr(
        "doc_id",
        "n_tokens",
        "domain",
        "array_max(posteriors) AS posterior",
        "rate",
        "copies",
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length, repetition and per-source boilerplate metrics, and whether it is kept."""
    return quality_report(Site(spark, folder).table("documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "n_removed_words",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing passages of 50 or more words that occur in an earlier document."""
    deduped_df = remove_repeats(
        Site(spark, folder).table("documents").select("doc_id", "text")
    )
    return deduped_df.withColumn("kept", words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _digest(F.col("kept"), " ").alias("kept_sha256"),
        "longest_repeat",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the documents, then predict each document's language and flag low-confidence results."""
    docs = Site(spark, folder).table("documents")
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by similarity to those labelled good and non-toxic, and sample 75% of them."""
    site = Site(spark, folder)
    docs = site.table("documents")
    return resample_by_importance(
        docs, get_trusted_documents(docs, site.table("labels"))
    ).drop(*KEY)


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, their spans as ``license:start:end``, and the maximum coverage."""
    return find_licenses(Site(spark, folder).table("documents")).selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_matches",
        "array_join(licenses, ',') AS licenses",
        "coalesce(array_max(matches.coverage), 0D) AS coverage",
        "array_join(transform(matches, span -> concat_ws(':', span.license, span.start, span.end)), ',') AS spans",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, with counts of likely live ones and copied examples.

    A document's source is treated as its owner, and each document as a repository.
    """
    docs = Site(spark, folder).table("documents")
    rule_order = F.array_position(
        F.lit([rule.name for rule in SECRET_RULES]), F.col("kind")
    )
    span_struct = F.struct("start", rule_order.alias("order"), "kind", "end", "verdict")
    secrets_df = (
        find_secrets(docs)
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list(span_struct)).alias("spans"))
    )
    spans = F.coalesce("spans", F.array())

    def count_spans(field: str, value: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(selected_spans: Column) -> Column:
        return F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    joined_df = docs.select(*document_key(), "doc_id").join(secrets_df, KEY, "left")
    return joined_df.select(
        "doc_id",
        *(count_spans("kind", rule.name) for rule in BASE_RULES),
        _digest(
            format_spans(
                F.filter(spans, lambda span: span["order"] <= len(BASE_RULES))
            ),
            ",",
        ).alias("base_sha256"),
        F.concat_ws(",", format_spans(spans)).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return duplicate_classes(Site(spark, folder).table("documents")).drop(*KEY)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every 100th embedding and its top 5 positives, mine the top 10 negatives at 30-90% of the positive score."""
    return mine_hard_negatives(
        Site(spark, folder).table("embeddings"), F.expr("vec_id % 100 = 0")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text, one line per block."""
    return extract_main_text(
        Site(spark, folder).table("pages").select("page_id", "url", "html")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Rotate and scale the embeddings so that their covariance is the identity matrix."""
    return whiten(Site(spark, folder).table("embeddings"))[0]


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, parts), 256)
