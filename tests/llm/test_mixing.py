import numpy as np
import pytest

from anteroom.llm.domains import domain_posteriors, fit_domains
from anteroom.llm.labelled import fit_language_mixture
from anteroom.llm.mixing import mix, mixture_rates, mixture_report
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_preserves_input_columns,
    documents,
    generate_text_from_alphabet,
)
from tests.support import to_multiset, rows_in, table

ALPHABET_BY_DOMAIN = {"code": "abc", "news": "def", "web": "ghi"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text_from_alphabet(n, alphabet), domain)
        for domain, alphabet in ALPHABET_BY_DOMAIN.items()
        for n in range(30)
    ]
    return fit_domains(
        table(
            spark, "text string, domain string", [*rows, (None, "void"), ("aa", None)]
        ),
        20,
    )


@pytest.fixture(scope="module")
def docs(spark):
    domains = [*ALPHABET_BY_DOMAIN, "web", "web"] * 60
    single_domain_texts = [
        generate_text_from_alphabet(f"doc {n}", ALPHABET_BY_DOMAIN[domain], 20 + n % 50)
        for n, domain in enumerate(domains)
    ]
    mixed_domain_texts = [
        f"{generate_text_from_alphabet(n, 'abc', 100 + n)} {generate_text_from_alphabet(n, 'ghi', 105)}"
        for n in range(10)
    ]
    edge_case_rows = [
        (None, None),
        (None, ""),
        *[(-1, "dd ee ff")] * 3,
        (-2, generate_text_from_alphabet("long", "ghi", 5000)),
    ]
    return documents(
        spark, [*enumerate(single_domain_texts + mixed_domain_texts), *edge_case_rows]
    )


def compute_expected_token_shares(rates_df) -> np.ndarray:
    rows = rates_df.collect()
    tokens = sum(
        row.n_rows * row.n_tokens * row.rate * np.array(row.posteriors) for row in rows
    )
    return tokens / sum(row.n_rows * row.n_tokens for row in rows)


def test_expected_token_shares_match_targets_with_soft_domain_assignments(docs, model):
    rates_df = mixture_rates(
        docs, model, {"code": 5, "news": 3, "web": 2}, token_share=0.8
    )
    assert model.domains == ["code", "news", "web"]
    assert compute_expected_token_shares(rates_df) == pytest.approx(
        [0.4, 0.24, 0.16], abs=1e-3
    )
    rows = rates_df.collect()
    assert any(0.2 < row.posteriors[0] < 0.8 for row in rows if row.n_tokens)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies for row in rows) == pytest.approx(
        sum(row.rate for row in rows), rel=0.1
    )
    assert rows_in(rates_df.filter("doc_id IS NULL"), "rate", "copies") == to_multiset(
        [(0.0, 0)] * 2
    )
    assert rows_in(rates_df.filter("doc_id = -1"), "n_rows", "n_tokens") == to_multiset(
        [(3, 3)]
    )


def test_max_token_budget_exhausts_limiting_domain_and_matches_weights(docs, model):
    rates_df = mixture_rates(
        docs, model, {"code": 1, "news": 2, "web": 1}, token_share=None, max_rate=1
    )
    news_share = compute_expected_token_shares(
        rates_df.selectExpr("n_rows", "n_tokens", "posteriors", "1D AS rate")
    )[1]
    assert compute_expected_token_shares(rates_df) == pytest.approx(
        [news_share / 2, news_share, news_share / 2], abs=1e-3
    )


def test_clips_rates_to_bounds_for_infeasible_targets(docs, model):
    rates_df = mixture_rates(docs, model, {"news": 1}, max_rate=2).filter(
        "n_tokens > 10"
    )
    assert set(rows_in(rates_df.filter("posteriors[1] > 0.99"), "rate")) == {(2.0,)}
    assert compute_expected_token_shares(rates_df)[[0, 2]] == pytest.approx(
        [0, 0], abs=1e-3
    )


def test_mix_emits_sampled_copy_counts_regardless_of_partitioning(docs, model):
    weights = {"code": 1, "news": 1, "web": 1}
    rate_rows = mixture_rates(docs, model, weights).collect()
    expected = [
        (row.doc_id,) for row in rate_rows for _ in range(row.n_rows * row.copies)
    ]
    mixed_df = mix(docs.repartition(3), model, weights)
    assert rows_in(mixed_df, "doc_id") == to_multiset(expected)
    assert_preserves_input_columns(mixed_df, docs)


def test_rejects_invalid_weights_and_handles_empty_input(spark, docs, model):
    for weights in ({"poetry": 1}, {"code": -1, "web": 2}, {}):
        with pytest.raises(ValueError):
            mixture_rates(docs, model, weights)
    assert mix(docs.limit(0), model, {"web": 1}).isEmpty()
    rates_df = mixture_rates(
        docs,
        *fit_language_mixture(docs, table(spark, LABELS_SCHEMA, [])),
        token_share=0.5,
    )
    assert set(rows_in(rates_df.filter("n_tokens > 0"), "rate")) == {(0.5,)}


def test_language_mixture_applies_junk_weight_and_upweights_low_resource_languages(
    spark,
):
    docs = documents(
        spark, [(n, f"text {n}", "en" if n < 5 else "fr") for n in range(7)]
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [*((n, 1, 0) for n in range(6)), (0, 0, None), (6, None, None), (None, 1, 0)],
    )
    _, weights = fit_language_mixture(docs, labels, junk_weight=0.1, exponent=0.5)
    assert weights == pytest.approx({"en": 0.6, "fr": 0.3, "junk": 0.1})


def test_rates_match_direct_least_squares_solution(docs, model):
    rows = (
        mixture_rates(docs, model, {"code": 2, "news": 2, "web": 3})
        .filter("n_tokens > 0")
        .collect()
    )
    tokens = np.array([r.n_rows * r.n_tokens for r in rows])
    posteriors = np.array([r.posteriors for r in rows])
    residuals = tokens.sum() * np.array([2, 2, 3]) / 7 - tokens @ posteriors
    min_norm_update = np.linalg.lstsq(posteriors.T * np.sqrt(tokens), residuals)[
        0
    ] / np.sqrt(tokens)
    assert [row.rate for row in rows] == pytest.approx(1 + min_norm_update, abs=1e-6)


def test_momentum_fits_overlapping_domains_at_least_as_well_in_fewer_passes(
    spark, model, caplog
):
    lengths = np.ceil(60 * np.random.default_rng(0).dirichlet([0.5] * 3, 200)).astype(
        int
    )
    segments = [
        [
            generate_text_from_alphabet(n, *spec)
            for spec in zip(ALPHABET_BY_DOMAIN.values(), row)
        ]
        for n, row in enumerate(lengths)
    ]
    mixed_domain_docs = documents(spark, [*enumerate(map(" ".join, segments))])
    weights = {"code": 0.47, "news": 0.47, "web": 0.06}
    with caplog.at_level("INFO", "anteroom.llm.mixing"):
        rows = mixture_rates(
            mixed_domain_docs, model._replace(temperature=3.0), weights
        ).collect()
    posteriors = np.array([row.posteriors for row in rows])
    tokens = np.array([row.n_tokens for row in rows])
    domain_tokens = posteriors.T * tokens
    targets = tokens.sum() * np.array([*weights.values()])
    inverse_gram = np.linalg.inv(domain_tokens @ posteriors)
    baseline_iterates = [np.ones(len(rows))]
    while (
        len(baseline_iterates) < 2
        or np.abs(domain_tokens @ (baseline_iterates[-1] - baseline_iterates[-2])).max()
        > 1e-4 * targets.sum()
    ):
        baseline_iterates.append(
            np.clip(
                baseline_iterates[-1]
                + posteriors
                @ inverse_gram
                @ (targets - domain_tokens @ baseline_iterates[-1]),
                0,
                4,
            )
        )
    residuals, baseline_residuals = (
        targets - domain_tokens @ rates
        for rates in ([row.rate for row in rows], baseline_iterates[-1])
    )
    assert (
        residuals @ inverse_gram @ residuals
        <= baseline_residuals @ inverse_gram @ baseline_residuals
    )
    assert caplog.records[-1].args[0] < len(baseline_iterates) - 1


def test_undersized_domain_is_exhausted_and_reported_and_shortfall_is_redistributed(
    docs, model, caplog
):
    weights = {"code": 1, "news": 20, "web": 3}
    rates_df = mixture_rates(docs, model, weights, token_share=0.5, max_rate=1)
    code, news, web = (
        mixture_report(rates_df, model, weights).orderBy("domain").collect()
    )
    assert (
        compute_expected_token_shares(rates_df).sum() == pytest.approx(0.5, abs=1e-3)
        and "weights of: news" in caplog.text
    )
    assert (
        news.expected_tokens == pytest.approx(news.tokens, rel=1e-3)
        and news.share < news.target_share
    )
    assert web.share == pytest.approx(3 * code.share, rel=1e-2)


def test_classifies_300_domains_with_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("anteroom.llm.domains.BROADCAST_CELLS", 1000)
    alphabets = {
        f"l{n:03}": "".join(chr(0x4E00 + 2 * (n % 299) + offset) for offset in range(2))
        for n in range(300)
    }
    examples = [
        (generate_text_from_alphabet(n, alphabet), domain)
        for domain, alphabet in alphabets.items()
        for n in range(3)
    ]
    rows = [
        (n, generate_text_from_alphabet("new", alphabet))
        for n, alphabet in enumerate(alphabets.values())
    ]
    edge_case_rows = [
        (-1, None),
        (-2, generate_text_from_alphabet("long", alphabets["l077"], 100_000)),
    ]
    model = fit_domains(table(spark, "text string, domain string", examples))
    posteriors_df = domain_posteriors(documents(spark, rows + edge_case_rows), model)
    # The last domain shares the first domain's alphabet, and a document with no tokens ties across all domains.
    expected = [(n, 60, f"l{n % 299:03}") for n in range(300)] + [
        (-1, 0, "l000"),
        (-2, 100_000, "l077"),
    ]
    assert rows_in(posteriors_df, "doc_id", "n_tokens", "domain") == to_multiset(
        expected
    )
