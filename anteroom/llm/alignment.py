"""Banded Smith-Waterman local alignment of two word sequences, with chaining across larger gaps."""

from typing import NamedTuple

import numpy as np

MATCH, _MISS = 2, -1
_BANDS_PER_TILE = 3
_CONFIDENT_MATCH_WORDS = 7


class Alignment(NamedTuple):
    """An alignment's score and its matching words, as (pattern offset, text position) pairs in ascending order."""

    score: int
    pairs: np.ndarray


def align_in_band(
    pattern: np.ndarray,
    text: np.ndarray,
    diagonal: int,
    band: int,
    anchored: bool = False,
) -> Alignment:
    """Return the best alignment that keeps each ``pattern[i]`` within ``band`` words of ``text[diagonal + i]``.

    A match scores 2; a substitution, insertion or deletion costs 1. An ``anchored`` alignment begins at the start of
    the pattern and the diagonal. Time and memory scale with pattern length and band width, not with text length.
    """
    width = 2 * band + 1
    positions = (
        diagonal - band + np.add.outer(np.arange(len(pattern)), np.arange(width))
    )
    is_match = (
        (text.take(positions, mode="clip") == pattern[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, MATCH, _MISS)

    # Columns are diagonals; the last stays 0 as the band boundary. The anchor bonus ensures no restart can score higher.
    scores = np.zeros((len(pattern) + 1, width + 1), np.int64)
    gap_scores = _MISS * np.arange(width)
    anchor_bonus = anchored * (MATCH - _MISS) * (len(pattern) + width)
    scores[0, band:-1] = np.maximum(anchor_bonus + gap_scores[: band + 1], 0)
    for row, row_match_scores in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + _MISS), 0
        )
        scores[row + 1, :-1] = np.maximum.accumulate(best - gap_scores) + gap_scores

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    score = int(scores[row, column]) - anchor_bonus
    pairs = []
    while row and (cell_score := scores[row, column]):
        if cell_score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                pairs.append((row, positions[row, column]))
        elif cell_score == scores[row - 1, column + 1] + _MISS:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(score, np.array(pairs[::-1], np.int64).reshape(-1, 2))


def align_chain(
    pattern: np.ndarray,
    text: np.ndarray,
    anchors: np.ndarray,
    seed: np.ndarray,
    band: int,
    max_gap: int,
) -> Alignment:
    """Extend an alignment in both directions from the ``seed`` pair and return its highest-scoring segment.

    The band is recentered as the alignment drifts. When banded extension fails, the chain resumes at one of the
    ``anchors`` (pairs of matching words) at most ``max_gap`` words ahead in both sequences.
    """
    (offset, position), reverse_origin = seed, seed - 1
    left_pairs = _extend_with_anchors(
        pattern[:offset][::-1],
        text[:position][::-1],
        reverse_origin - anchors,
        band,
        max_gap,
    )
    right_pairs = _extend_with_anchors(
        pattern[offset:], text[position:], anchors - seed, band, max_gap
    )
    pairs = np.concatenate([reverse_origin - left_pairs[::-1], seed + right_pairs])

    cumulative_scores = np.cumsum(_score_deltas(pairs, pairs[0]))
    end = (cumulative_scores - np.minimum.accumulate(cumulative_scores)).argmax()
    start = end - cumulative_scores[end::-1].argmin()
    return Alignment(
        int(cumulative_scores[end] - cumulative_scores[start]) + MATCH,
        pairs[start : end + 1],
    )


def _extend_with_anchors(
    pattern: np.ndarray, text: np.ndarray, anchors: np.ndarray, band: int, max_gap: int
) -> np.ndarray:
    """Return matching pairs from the start of both sequences until the score drops ``max_gap`` below its peak (X-drop).

    When banded extension stops, resume at the nearest anchor, preferring those with nearby matches over isolated ones.
    """
    segments = [_extend_in_band(pattern, text, band)]
    cursor = np.zeros(2, np.int64)
    gap_budget = max_gap
    while True:
        if len(segments[-1]):
            gap_budget = min(
                gap_budget + _score_deltas(segments[-1], cursor).sum(), max_gap
            )
            cursor = segments[-1][-1] + 1
        candidates = anchors[
            ((anchors >= cursor) & (anchors <= cursor + gap_budget)).all(axis=1)
        ]
        if not len(candidates):
            return np.concatenate(segments)
        windows = candidates[:, :, None] + np.arange(
            -_CONFIDENT_MATCH_WORDS, 2 * _CONFIDENT_MATCH_WORDS
        )
        n_matches = (
            pattern.take(windows[:, 0], mode="wrap")
            == text.take(windows[:, 1], mode="wrap")
        ).sum(axis=1)
        anchor = candidates[
            np.lexsort(
                [(candidates - cursor).max(axis=1), n_matches < _CONFIDENT_MATCH_WORDS]
            )[0]
        ]
        left_pairs = _extend_in_band(
            pattern[cursor[0] : anchor[0]][::-1],
            text[cursor[1] : anchor[1]][::-1],
            band,
        )
        right_pairs = _extend_in_band(pattern[anchor[0] :], text[anchor[1] :], band)
        segments.append(
            np.concatenate([anchor - 1 - left_pairs[::-1], anchor + right_pairs])
        )


def _score_deltas(pairs: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Return each pair's match score minus the penalty for the preceding gap."""
    return MATCH + _MISS * (np.diff(pairs, axis=0, prepend=[start - 1]).max(axis=1) - 1)


def _extend_in_band(pattern: np.ndarray, text: np.ndarray, band: int) -> np.ndarray:
    """Match words from the start of both sequences, bridging exact runs with banded tiles while the score improves."""
    segments = []
    cursor = np.zeros(2, np.int64)
    tile_size = _BANDS_PER_TILE * (band + 1)
    while True:
        run_length = _common_prefix_length(pattern[cursor[0] :], text[cursor[1] :])
        segments.append(cursor + np.arange(run_length)[:, None])
        cursor = cursor + run_length
        pattern_tile = pattern[cursor[0] :][:tile_size]
        text_tile = text[cursor[1] :][: tile_size + band]
        if (
            not len(pattern_tile)
            or not len(text_tile)
            or not len(
                pairs := align_in_band(pattern_tile, text_tile, 0, band, True).pairs
            )
        ):
            return np.concatenate(segments)
        segments.append(cursor + pairs)
        cursor = segments[-1][-1] + 1


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.append(left[: len(right)] == right[: len(left)], False).argmin())
