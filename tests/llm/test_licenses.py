import re
from random import Random

import numpy as np
import pytest

from anteroom import Site
from anteroom.llm import queries
from anteroom.llm.alignment import align_in_band
from anteroom.llm.license_templates import TEMPLATES, Template
from anteroom.llm.licenses import TemplateIndex, find_licenses, winnow
from tests.llm.support import documents, generate_text
from tests.support import to_multiset, rows_in

LICENSE_BY_NOTICE = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License": "MIT",
}

TEMPLATE_INDEX = TemplateIndex(TEMPLATES, min_coverage=0.7, band=16, max_gap=500)
MIT = next(template.text for template in TEMPLATES if template.license == "MIT")


def find_last_word_end(text: str) -> int:
    return len(re.sub(r"\W+$", "", text))


def test_banded_alignment_score_matches_reference_smith_waterman():
    rng = Random(1)
    for _ in range(300):
        pattern, text = (rng.choices(range(4), k=rng.randint(1, 14)) for _ in range(2))
        diagonal = rng.randint(-3, 8)
        band = rng.randrange(5)
        dp = {}
        for i, token in enumerate(pattern):
            for j in range(
                max(diagonal + i - band, 0), min(diagonal + i + band + 1, len(text))
            ):
                diagonal_score = dp.get((i - 1, j - 1), 0) + (
                    2 if text[j] == token else -1
                )
                dp[i, j] = max(
                    0,
                    diagonal_score,
                    dp.get((i - 1, j), 0) - 1,
                    dp.get((i, j - 1), 0) - 1,
                )
        score, pairs = align_in_band(np.array(pattern), np.array(text), diagonal, band)
        assert score == max(dp.values(), default=0) <= 2 * len(pairs)
        assert (
            all(pattern[i] == text[j] for i, j in pairs)
            and (np.diff(pairs, axis=0) > 0).all()
        )


def test_winnowing_selects_only_the_minimum_hash_of_each_window():
    hashes = np.array(Random(2).sample(range(1000), 100))
    assert set(hashes[winnow(hashes, 4)]) == {
        min(hashes[start : start + 4]) for start in range(97)
    }


def test_each_template_matches_only_its_own_license(spark):
    templates = [template for template in TEMPLATES if template.license]
    templates += [
        Template(name, f"SPDX-License-Identifier: {name}")
        for name in sorted({t.license for t in templates})
    ]
    docs = documents(
        spark,
        [
            (n, f"🙂 header\n{template.text.upper()}\nbody")
            for n, template in enumerate(templates)
        ],
    )
    expected = [
        (n, [(t.license, 9, 9 + find_last_word_end(t.text), 1.0)])
        for n, t in enumerate(templates)
    ]
    assert rows_in(find_licenses(docs), "doc_id", "matches") == to_multiset(expected)


@pytest.mark.parametrize(
    "name, ending",
    [
        ("BSD-2-Clause", "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"),
        ("ISC", "IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"),
        ("Unlicense", "For more information, please refer to https://unlicense.org"),
    ],
)
def test_span_ends_at_last_word_and_truncated_license_has_partial_coverage(
    spark, name, ending
):
    license_text = " ".join(
        next(
            template.text for template in TEMPLATES if template.license == name
        ).split()
    )
    truncated, matched_ending, _ = license_text.partition(ending)
    docs = documents(spark, [(1, f"{truncated}{ending}.\nbody"), (2, truncated)])
    (full_match,), (partial_match,) = (
        row.matches for row in find_licenses(docs).orderBy("doc_id").collect()
    )
    assert matched_ending and full_match == (name, 0, len(truncated + ending), 1.0)
    assert partial_match.license == name and partial_match.coverage < 1


def test_matches_reworded_licenses_and_handles_edge_cases(spark):
    reworded = MIT.replace("any person", "every natural or legal person").replace(
        "sublicense,", ""
    )
    rows = [
        (1, reworded.replace("\n", "\n * ")),
        (2, MIT[:300]),
        (
            3,
            "Released under the Beerware License. Licensed under the GNU General Public License, version 7.",
        ),
        *[(None, "All rights reserved. " * 500)] * 2,
        (
            4,
            f"{generate_text(4, 100_000)} Released under the MIT License. Licensed under CC BY-SA 4.0",
        ),
        (5, None),
        (5, ""),
    ]
    result_df = find_licenses(documents(spark, rows)).selectExpr(
        "*", "size(matches) AS n"
    )
    assert rows_in(result_df, "doc_id", "licenses", "n") == to_multiset(
        [
            (1, ["MIT"], 1),
            (2, [], 0),
            (3, [], 0),
            (4, ["CC-BY-SA-4.0", "MIT"], 2),
            (5, [], 0),
            (5, [], 0),
        ]
        + [(None, ["LicenseRef-All-Rights-Reserved"], 500)] * 2
    )
    assert 0.95 < result_df.filter("doc_id = 1").first().matches[0].coverage < 1


def test_finds_sample_corpus_notices_at_expected_offsets(spark, data_dir):
    site = Site(spark, data_dir / "sf0.01")
    rows = (
        queries.license_matches(spark, site.folder)
        .join(site.table("documents"), "doc_id")
        .collect()
    )
    expected = [
        (row, notice, row.text.find(notice))
        for row in rows
        for notice in LICENSE_BY_NOTICE
        if notice in row.text
    ]
    assert expected and all(
        f"{LICENSE_BY_NOTICE[notice]}:{start}:{start + len(notice)}" in row.spans
        for row, notice, start in expected
    )
    assert all(
        "licen" in row.text.lower() or "rights" in row.text.lower()
        for row in rows
        if row.n_matches
    )


def test_handles_empty_input_and_rejects_too_short_templates(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 words"):
        find_licenses(documents(spark, []), [Template("MIT", "MIT")])


def test_concatenated_full_licenses_match_without_false_positives():
    full_licenses = [template for template in TEMPLATES if len(template.text) > 5000]
    text = "\n\n".join(template.text for template in full_licenses)
    starts = [text.index(template.text) for template in full_licenses]
    assert TEMPLATE_INDEX.scan(text) == [
        (t.license, start, start + find_last_word_end(t.text), 1.0)
        for t, start in zip(full_licenses, starts)
    ]
    assert {"Apache-2.0", "CC0-1.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= {
        template.license for template in full_licenses
    }


@pytest.mark.parametrize("added", [16, 17, 40, 90])
def test_matches_across_long_insertion(added):
    words = MIT.split()
    text = " ".join([*words[:80], generate_text(1, added), *words[80:]])
    assert TEMPLATE_INDEX.scan(text) == [("MIT", 0, find_last_word_end(text), 1.0)]


def test_matches_spdx_tags_ignores_bare_names_and_breaks_ties_alphabetically():
    assert TEMPLATE_INDEX.scan("// SPDX-License-Identifier: MIT\nint x;") == [
        ("MIT", 3, 31, 1.0)
    ]
    assert [
        match[0]
        for match in TEMPLATE_INDEX.scan("# SPDX-License-Identifier: LGPL-2.1-or-later")
    ] == ["LGPL-2.1"]
    assert (
        TEMPLATE_INDEX.scan(
            "We discussed the GNU General Public License, version 2, at length."
        )
        == []
    )
    duplicate_text_index = TemplateIndex(
        [Template(name, "free for all to use") for name in "ba"], 0.7, 16, 500
    )
    assert duplicate_text_index.scan("Free for all to use") == [("a", 0, 19, 1.0)]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
        (
            "(mit or apache-2.0) AND (GPL-3.0+ OR Zlib) */",
            ["MIT", "Apache-2.0", "GPL-3.0", "Zlib"],
        ),
        (
            "GPL-2.0-only WITH Classpath-exception-2.0 OR EPL-2.0-->",
            ["GPL-2.0", "EPL-2.0"],
        ),
        ("BSD-3-Clause\nor something else", ["BSD-3-Clause"]),
        ("NOASSERTION", []),
        ("\nMIT", []),
    ],
)
def test_extracts_all_licenses_from_spdx_expression(expression, expected):
    assert [
        match[0]
        for match in TEMPLATE_INDEX.scan(f"/* SPDX-License-Identifier: {expression}")
    ] == expected


def test_each_license_in_spdx_expression_has_its_own_span():
    text = (
        "é😀 SPDX-License-Identifier: (ISC AND LGPL-2.1-or-later). All rights reserved."
    )
    spans = [text[start:end] for _, start, end, _ in TEMPLATE_INDEX.scan(text)]
    assert spans == [
        "SPDX-License-Identifier: (ISC",
        "LGPL-2.1-or-later",
        "All rights reserved",
    ]


def test_index_matches_brute_force_alignment():
    rng = Random(3)
    templates = {
        name: generate_text(name, length, 300).split()
        for name, length in zip("abcd", (30, 60, 120, 200))
    }
    index = TemplateIndex(
        [Template(name, " ".join(words)) for name, words in templates.items()],
        0.7,
        8,
        100,
    )

    def to_token_ids(words: list[str]) -> np.ndarray:
        return np.array([int(word[1:]) for word in words])

    for seed in range(60):
        words = list(templates[source_license := rng.choice([*templates])])
        for _ in range(len(words) // 20):
            start = rng.randrange(len(words))
            size = rng.choice([1, 1, 1, 3, 12, 25])
            # Insert unrelated words, since an isolated chance match deep inside a gap would fall outside every band.
            words[start : start + rng.choice([0, 1, size])] = generate_text(
                rng.random(), rng.choice([0, size])
            ).split()
        words = [
            *generate_text(seed, 40, 300).split(),
            *words,
            *generate_text(-seed, 40, 300).split(),
        ]
        expected_counts = {
            name: len(
                align_in_band(
                    to_token_ids(template_words), to_token_ids(words), 0, len(words)
                ).pairs
            )
            for name, template_words in templates.items()
        }
        actual_counts = {
            name: coverage * len(templates[name])
            for name, _, _, coverage in index.scan(" ".join(words))
        }
        assert (
            {
                name
                for name, n in expected_counts.items()
                if n >= 0.7 * len(templates[name])
            }
            <= set(actual_counts)
            <= {source_license}
        )
        # A run of up to five words between two wide gaps may contain no fingerprint, so the index can miss it.
        assert all(
            round(n) >= expected_counts[name] - 5 for name, n in actual_counts.items()
        )
