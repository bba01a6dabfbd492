"""Learn stop words for the ``main_text`` block rules from prose in the same languages as the pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.llm.corpus import corpus_work, words
from anteroom.scale.ordered import top_n_per_group

_WORD_PATTERN = r"[\p{L}\p{M}]+"


def learn_stop_words(
    docs: DataFrame, per_language: int = 40, min_documents: int = 2
) -> frozenset[str]:
    """Return the top ``per_language`` lowercase words per ``lang`` by document frequency, breaking ties alphabetically.

    A word counts once per row, so a single long or repetitive text cannot make it a stop word, and must appear in at
    least ``min_documents`` rows. Texts are scanned in full, and duplicate rows all count. Rows with a null language or
    text are skipped, other columns are ignored, and empty input returns an empty set. Only the selected words are
    collected to the driver.
    """
    if per_language < 1:
        raise ValueError("per_language must be positive")
    word = F.explode(F.array_distinct(words(F.lower("text"), _WORD_PATTERN))).alias(
        "word"
    )
    doc_frequencies = (
        docs.filter("lang IS NOT NULL")
        .select("lang", word)
        .groupBy("lang", "word")
        .count()
    )
    frequent_words = doc_frequencies.filter(F.col("count") >= min_documents)
    with corpus_work(docs.sparkSession):
        top_words = top_n_per_group(
            frequent_words, ["lang"], [F.desc("count"), "word"], per_language
        )
        return frozenset(word for (word,) in top_words.select("word").collect())
