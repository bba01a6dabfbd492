"""Detect license texts and notices in documents, even when reformatted or slightly reworded.

Template fingerprints are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003) and stored in an inverted index
that is shipped to every task. An index hit gives a candidate template and start position, which is then verified by
sequence alignment. The scan therefore takes a single pass over the corpus, with no shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.llm.alignment import MATCH, align_chain
from anteroom.llm.arrays import expand_counts, make_row_udf, reduce_windows
from anteroom.llm.corpus import document_key, stored_result
from anteroom.llm.license_templates import TEMPLATES, Template
from anteroom.llm.spdx import parse_license_expression

MAX_TEMPLATE_WORDS = 1_000_000

_WORD = re.compile(r"[^\W_]+")
_GRAM_WORDS = 3
_WINNOWING_GRAMS = 4
_FINGERPRINTS_PER_HIT = 40
_UNKNOWN_WORD_ID = 0
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "coverage": pa.float64(),
        }
    )
)


@stored_result
def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    band: int = 16,
    max_gap: int = 500,
) -> DataFrame:
    """Return each row's key, ``doc_id``, sorted ``licenses``, and ``matches`` ordered by position in the text.

    A match contains the ``license``, its ``start`` and exclusive ``end`` in code points, and its ``coverage``: the
    fraction of template words matched in order, which is at least ``min_coverage``. Case and punctuation are ignored.
    A template is aligned wherever one in 40 of its fingerprints (at least one) fall within ``band`` words of their
    expected positions. The alignment bridges up to ``max_gap`` inserted or deleted words if the subsequent matches
    outweigh the gap penalty. An SPDX tag yields one match per license in its expression, even those with no template.

    When matches overlap, the highest-scoring one is kept, so a license mentioned inside another is not reported. Ties
    are broken by highest coverage, then earliest position, then alphabetically. A null or empty text has no matches.
    There is one output row per input row, including duplicates and null ids, so empty input produces empty output.
    Texts are not truncated, and other columns are ignored.

    Each template must have at least three words, and the total must not exceed ``MAX_TEMPLATE_WORDS``.
    """
    scan_udf = make_row_udf(
        TemplateIndex(templates, min_coverage, band, max_gap).scan, _MATCHES_TYPE
    )
    matches_df = docs.select(
        *document_key(), "doc_id", scan_udf("text").alias("matches")
    )
    return matches_df.withColumn(
        "licenses", F.sort_array(F.array_distinct("matches.license"))
    )


def winnow(ngram_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of ``window_size`` hashes."""
    windows = np.lib.stride_tricks.sliding_window_view(
        ngram_hashes, min(window_size, len(ngram_hashes))
    )
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class _EncodedTemplate(NamedTuple):
    """A template encoded as word ids. ``license`` is empty for an SPDX tag."""

    license: str
    words: np.ndarray
    key_words: frozenset[int]
    least_hits: int


class _Match(NamedTuple):
    score: int
    coverage: float
    first: int
    last: int
    license: str


class TemplateIndex:
    """Templates encoded as word ids, with an inverted index from fingerprint to (template, offset) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        band: int,
        max_gap: int,
    ):
        tokenized = [_words(template.text) for template in templates]
        if (
            not tokenized
            or min(map(len, tokenized)) < _GRAM_WORDS
            or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"give templates of {_GRAM_WORDS} words or more, and {MAX_TEMPLATE_WORDS} at most in all"
            )
        self._min_coverage = min_coverage
        self._band = band
        self._max_gap = max_gap
        self._numbers = {
            word: word_id
            for word_id, word in enumerate(
                sorted(set().union(*tokenized)), _UNKNOWN_WORD_ID + 1
            )
        }
        self._patterns, postings = [], []
        for template_id, template in enumerate(
            sorted(templates, key=lambda template: -len(template.text))
        ):
            word_ids = self._encode(template.text)
            keyword_ids = frozenset(self._encode(template.key_words).tolist())
            ngram_hashes = reduce_windows(word_ids, _GRAM_WORDS)
            # One changed word invalidates much of a short notice, so use a smaller window to keep more fingerprints.
            offsets = winnow(
                ngram_hashes, min(_WINNOWING_GRAMS, 1 + len(ngram_hashes) // 12)
            )
            postings += zip(
                ngram_hashes[offsets].tolist(), repeat(template_id), offsets.tolist()
            )
            min_hits = ceil(len(offsets) / _FINGERPRINTS_PER_HIT)
            self._patterns.append(
                _EncodedTemplate(
                    template.license or "", word_ids, keyword_ids, min_hits
                )
            )
        fingerprints, self._templates, self._offsets = np.array(sorted(postings)).T
        self._fingerprints, self._starts, self._counts = np.unique(
            fingerprints, return_index=True, return_counts=True
        )
        self._least_hits = np.array([pattern.least_hits for pattern in self._patterns])
        self._spellings = {
            pattern.license.lower(): pattern.license for pattern in self._patterns
        }

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Return the matches in a single text as (license, start, end, coverage) tuples."""
        word_ids = self._encode(text or "")
        matches = []
        best_scores = np.zeros(len(word_ids), np.int64)
        for pattern, hits in self._candidates(word_ids):
            # Longer templates are aligned first. Prune hits where one already exceeds this template's maximum score.
            for match in self._align(
                pattern,
                word_ids,
                hits[best_scores[hits[:, 1]] <= MATCH * len(pattern.words)],
            ):
                matches.append(match)
                best_scores[match.first : match.last + 1] = best_scores[
                    match.first : match.last + 1
                ].clip(match.score)
        if not matches:
            return []
        spans = [word.span() for word in _WORD.finditer(text)]
        covered = np.zeros(len(word_ids), bool)
        selected = []
        for match in sorted(
            matches,
            key=lambda match: (
                -match.score,
                -match.coverage,
                match.first,
                match.license,
            ),
        ):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                start = spans[match.first][0]
                end = spans[match.last][1]
                if match.license:
                    selected.append((match.license, start, end, match.coverage))
                elif spdx_matches := list(
                    parse_license_expression(text, start, end, self._spellings)
                ):
                    selected += [
                        (*spdx_match, match.coverage) for spdx_match in spdx_matches
                    ]
                    covered[match.last : bisect_left(spans, (spdx_matches[-1][2],))] = (
                        True
                    )
        return sorted(selected, key=lambda match: match[1])

    def _encode(self, text: str) -> np.ndarray:
        return np.fromiter(
            map(self._numbers.get, _words(text), repeat(_UNKNOWN_WORD_ID)), np.int64
        )

    def _candidates(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[_EncodedTemplate, np.ndarray]]:
        """Yield each template with enough hits, along with its (template offset, text position) hits in text order."""
        ngram_hashes = reduce_windows(word_ids, _GRAM_WORDS)
        fingerprint_indices = np.searchsorted(self._fingerprints, ngram_hashes)
        positions = np.flatnonzero(
            self._fingerprints.take(fingerprint_indices, mode="clip") == ngram_hashes
        )
        if not len(positions):
            return
        position_indices, posting_offsets = expand_counts(
            self._counts[fingerprint_indices[positions]]
        )
        postings = (
            self._starts[fingerprint_indices[positions[position_indices]]]
            + posting_offsets
        )
        template_ids = self._templates[postings]
        hits = np.stack([self._offsets[postings], positions[position_indices]], axis=1)
        for template_id in np.flatnonzero(
            np.bincount(template_ids, minlength=len(self._patterns)) >= self._least_hits
        ):
            if len(word_ids) >= self._min_coverage * len(
                self._patterns[template_id].words
            ):
                yield self._patterns[template_id], hits[template_ids == template_id]

    def _align(
        self, pattern: _EncodedTemplate, word_ids: np.ndarray, hits: np.ndarray
    ) -> Iterator[_Match]:
        """Align from each seed in descending order of hit count, skipping seeds covered by an earlier alignment."""
        template_length = len(pattern.words)
        min_words = self._min_coverage * len(pattern.words)
        positions = hits[:, 1].copy()
        visited = np.zeros(len(word_ids), bool)
        for seed in self._seeds(hits, pattern.least_hits) if len(hits) else ():
            if visited[seed[1]]:
                continue
            start = seed[1] - seed[0]
            # Beyond this window, gap penalties would exceed the template's maximum score.
            low = max(start - MATCH * template_length, 0)
            high = start + (MATCH + 1) * template_length
            window = word_ids[low:high]
            if np.count_nonzero(window) < min_words or not pattern.key_words.issubset(
                window.tolist()
            ):
                continue
            anchors = hits[slice(*np.searchsorted(positions, [low, high]))] - (0, low)
            score, pairs = align_chain(
                pattern.words,
                window,
                anchors,
                seed - (0, low),
                self._band,
                self._max_gap,
            )
            matched = pairs[:, 1] + low
            visited[matched[0] : matched[-1] + 1] = True
            if len(matched) >= min_words and pattern.key_words.issubset(
                word_ids[matched].tolist()
            ):
                yield _Match(
                    score,
                    len(matched) / template_length,
                    int(matched[0]),
                    int(matched[-1]),
                    pattern.license,
                )

    def _seeds(self, hits: np.ndarray, min_hits: int) -> np.ndarray:
        """Return the median hit for each start with at least ``min_hits`` hits in its band, by descending hit count."""
        starts = hits[:, 1] - hits[:, 0]
        order = np.argsort(starts, kind="stable")
        unique_starts, first_indices, counts = np.unique(
            starts[order], return_index=True, return_counts=True
        )
        lows, highs = np.searchsorted(
            starts[order], [unique_starts - self._band, unique_starts + self._band + 1]
        )
        ranking = np.argsort(-counts, kind="stable")
        return hits[
            order[
                (first_indices + counts // 2)[
                    ranking[(highs - lows)[ranking] >= min_hits]
                ]
            ]
        ]


def _words(text: str) -> list[str]:
    return list(map(str.lower, _WORD.findall(text)))
