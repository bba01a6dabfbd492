"""A positional inverted index over a corpus, with batch phrase search."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.functions.text import fold_ascii_case
from anteroom.llm.corpus import KEY, word_hashes, words
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.sieve import BloomFilter
from anteroom.scale.skew import broadcast_or_salted_join

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters. Assumes A-Z have already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words are never empty, so the empty string is a safe end-of-text sentinel. Its position gives the document length.
_END_OF_TEXT = ""

# Posting lists are intersected in blocks of this many positions to bound the cost of terms repeated within a document.
_BLOCK_WORDS = 32
_BLOCK_KEY = [*KEY, "block"]


def hash_terms(text: Column | str) -> Column:
    """Tokenize text into the 64-bit term hashes stored in the index."""
    return word_hashes(fold_ascii_case(text), WORD_PATTERN)


class PositionalIndex:
    """An index persisted in ``folder``, with ``postings`` for every word and a ``dictionary`` of term frequencies.

    Postings are partitioned by document and sorted by term within each partition. Building the index therefore does
    not shuffle them, and even the most frequent term's posting list is spread across all partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.postings = spark.read.parquet(f"{folder}/postings").withColumn(
            "id_hash", F.xxhash64("doc_id")
        )
        self.dictionary = spark.read.parquet(f"{folder}/dictionary")

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> Self:
        """Index every word in ``docs`` and write the index to a new folder."""
        tokens_with_sentinel = F.concat(
            words(fold_ascii_case("text"), WORD_PATTERN), F.array(F.lit(_END_OF_TEXT))
        )
        postings = (
            docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .select(
                "doc_id",
                "text_hash",
                F.posexplode(tokens_with_sentinel).alias("position", "word"),
            )
            .select(F.xxhash64("word").alias("term"), "doc_id", "text_hash", "position")
        )
        stored_postings = materialize_to_disk(
            postings.sortWithinPartitions("term"), f"{folder}/postings"
        )
        stored_postings.groupBy("term").agg(
            F.count("*").alias("frequency")
        ).write.parquet(f"{folder}/dictionary")
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return the document key, ``doc_id`` and ``n_words`` of each indexed row."""
        sentinel_postings = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_OF_TEXT))
        )
        return sentinel_postings.select(
            *KEY, "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, a table of unique ``phrase`` ids and their non-empty ``terms``.

        A phrase matches at an occurrence of its rarest term (the earliest, on ties) if every other term is within
        ``slop`` words of its expected position. Each match contains the document key, the ``phrase``, the word
        positions ``start`` and ``end`` (exclusive) that an exact match would span, and an ``exact`` flag that is true
        if every term is at its expected position.
        """
        starts = materialize_to_disk(self._intersect_rarest(phrases, slop))
        candidates = (
            broadcast_or_salted_join(
                starts, phrases.select("phrase", "terms"), ["phrase"], "inner", KEY
            )
            .withColumn("end", F.expr("start + size(terms)"))
            .withColumn(
                "block", _blocks(F.col("start") - slop, F.col("end") - 1 + slop)
            )
        )
        candidate_postings = (
            BloomFilter(candidates, _BLOCK_KEY)
            .filter(_assign_blocks(self.postings))
            .distinct()
        )
        actual_offset = F.expr("position - start")
        term_matches = (
            candidates.join(candidate_postings, _BLOCK_KEY)
            .filter("array_contains(terms, term)")
            .withColumn(
                "offset",
                F.explode(F.sequence(actual_offset - slop, actual_offset + slop)),
            )
            .filter("get(terms, offset) = term")
        )
        return (
            term_matches.groupBy(*KEY, "phrase", "start", "end")
            .agg(
                F.size(F.collect_set("offset")).alias("near"),
                F.count_if(F.col("offset") == actual_offset).alias("in_place"),
            )
            .filter("near = end - start")
            .selectExpr(*KEY, "phrase", "start", "end", "in_place = near AS exact")
        )

    def _intersect_rarest(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Find candidate start positions by intersecting each phrase's two shortest posting lists.

        Longer posting lists are read only for these candidates.
        """
        terms = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
        frequencies = BloomFilter(terms, ["term"]).filter(self.dictionary)
        terms_by_frequency = F.expr(
            "sort_array(collect_list(struct(coalesce(frequency, 0) AS frequency, offset, term)))"
        )
        rarest_pairs = materialize_to_disk(
            broadcast_or_salted_join(terms, frequencies, ["term"], "left", ["phrase"])
            .groupBy("phrase")
            .agg(F.slice(terms_by_frequency, 1, 2).alias("pair"))
            .filter("pair[0].frequency > 0")
            .selectExpr(
                "phrase",
                "pair[0].term AS term",
                "pair[0].offset AS offset",
                "element_at(pair, -1) AS second",
            )
        )
        rare_terms = rarest_pairs.selectExpr(
            "explode(array(term, second.term)) AS term"
        )
        rare_postings = materialize_to_disk(
            _assign_blocks(BloomFilter(rare_terms, ["term"]).filter(self.postings))
        )
        expected_positions = (
            broadcast_or_salted_join(
                rare_postings, rarest_pairs, ["term"], "inner", KEY
            )
            .withColumn("start", F.expr("position - offset"))
            .selectExpr(
                *KEY, "phrase", "start", "second.term", "start + second.offset AS place"
            )
            .withColumn("block", _blocks(F.col("place") - slop, F.col("place") + slop))
        )
        pair_matches = expected_positions.join(
            rare_postings.distinct(), [*_BLOCK_KEY, "term"]
        ).filter(F.expr("abs(position - place)") <= slop)
        return pair_matches.select(*KEY, "phrase", "start").distinct()


def _assign_blocks(postings: DataFrame) -> DataFrame:
    return postings.select(
        *KEY,
        "term",
        "position",
        F.floor(F.col("position") / _BLOCK_WORDS).alias("block"),
    )


def _blocks(first: Column, last: Column) -> Column:
    """Explode to one row per block overlapping the positions ``first`` to ``last`` (inclusive)."""
    return F.explode(
        F.sequence(F.floor(first / _BLOCK_WORDS), F.floor(last / _BLOCK_WORDS))
    )
