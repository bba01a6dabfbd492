"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``benchmark`` and ``labels`` tables. Every stage processes texts of any length without truncation, preserves all input
columns regardless of name, treats a null id like any other id, and returns an empty result for empty input. Duplicate
rows are kept or dropped together, except in deduplication, which keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from anteroom.llm.decontamination import drop_contaminated
from anteroom.llm.labelled import JUNK, fit_language_mixture
from anteroom.llm.mixing import mix
from anteroom.llm.near_duplicates import drop_near_duplicates
from anteroom.llm.quality_rules import apply_quality_rules
from anteroom.llm.sharding import write_shards
from anteroom.scale.lineage import materialize_to_disk, new_scratch_path, scratch_scope
from anteroom.sources.site import Site


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop texts that are null, short, repetitive or lose too much content."""
    return apply_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of duplicate rows and exact or near-duplicate texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    return drop_contaminated(docs, Site(spark, sf_dir).table("benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample junk and overrepresented languages to the target domain weights. Documents with no words are dropped.

    Nothing is upsampled, so the output is the largest sample that meets the language weights. Junk, and rare languages
    with less than a third of their target weight, do not limit its size: if below target, they are kept in full.
    """
    model, weights = fit_language_mixture(docs, Site(spark, sf_dir).table("labels"))
    return mix(docs, model, weights, token_share=None, max_rate=1.0, optional=[JUNK])


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to a shard of bounded size, and return the rows with their ``shard``."""
    return write_shards(docs, output or new_scratch_path(spark))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each intermediate result to Parquet.

    Shards are written to the new directory ``output``, or by default to one under ``spark.checkpoint.dir``.
    Intermediate tables are released at the end.
    """
    docs = Site(spark, sf_dir).table("documents")
    output = output or new_scratch_path(spark)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope(spark):
        for _, stage in filter_stages:
            docs = materialize_to_disk(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, output)
