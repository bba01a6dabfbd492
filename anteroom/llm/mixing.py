"""Resample a corpus to target per-domain token shares, using soft domain assignments."""

import logging
from collections.abc import Collection, Mapping
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.llm.corpus import (
    KEY,
    stored_result,
    deterministic_uniform,
    unpack_rows,
    join_document_results,
)
from anteroom.llm.domains import DomainModel, collection_literal, domain_posteriors
from anteroom.scale.lineage import materialize_to_disk

_STEPS_PER_TABLE = 4
_DOMAINS_PER_TASK = 64
_log = logging.getLogger(__name__)


@stored_result
def mixture_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    token_share: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
    optional: Collection[str] = (),
    rare_share: float = 0.05,
    max_lift: float = 3.0,
) -> DataFrame:
    """Fit per-document sampling rates so that each domain's expected token count matches its target.

    The token budget is ``token_share`` times the corpus token count, split into targets in proportion to ``weights``.
    A domain without a weight has a target of 0, and a weight for an unknown domain is an error. A document contributes
    tokens to each domain in proportion to its posterior. Rates are a least-squares fit bounded by 0 and ``max_rate``.
    The fit converges when a step changes no domain's token count by more than ``tolerance`` times the budget.

    A domain with too few tokens for its target is sampled entirely at ``max_rate``, and the shortfall is redistributed
    to the other domains. Such domains are logged in a warning; see ``mixture_report`` for the numbers.

    If ``token_share`` is None, the budget is the largest that every domain can supply, excluding ``optional`` and
    rare domains. A domain is rare if it makes up less than ``rare_share`` of the corpus and its weight exceeds
    ``max_lift`` times its share. This prevents a long tail of rare domains from forcing the others to be downsampled.

    Returns ``domain_posteriors`` plus each document's ``rate`` and ``copies``, a random integer with mean ``rate``.
    Duplicate rows each count towards the token totals and each get the document's copies. Documents without words
    have a rate of 0. If the model has no domains, all other documents have a rate of ``token_share``. Null ids are
    treated like any other id, texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    shares = _target_shares(model, weights)
    if (token_share or 0) < 0 or max_rate <= 0 or tolerance <= 0:
        raise ValueError(
            "token_share must not be negative, and max_rate and tolerance must be positive"
        )
    rates_df = materialize_to_disk(domain_posteriors(docs, model))
    (tokens,) = _expected_tokens(rates_df, len(shares), "1D")
    if tokens.any():
        if token_share is None:
            is_rare = tokens / tokens.sum() < np.minimum(rare_share, shares / max_lift)
            is_limiting = ~is_rare & ~np.isin(model.domains, list(optional))
            requested = shares * _max_feasible_budget(
                max_rate * tokens, shares, is_limiting
            )
        else:
            requested = shares * _water_filling_budget(
                max_rate * tokens, shares, token_share * tokens.sum()
            )
        is_capped = requested > (1 + 1e-9) * max_rate * tokens
        targets = np.minimum(requested, max_rate * tokens)
        if is_capped.any():
            _log.warning(
                "too few tokens for the weights of: %s",
                ", ".join(compress(model.domains, is_capped)),
            )
        rates_df = rates_df.withColumn(
            "rate", F.lit(float(targets.sum() / tokens.sum()))
        )
        rates_df = _optimize_rates(rates_df, targets, is_capped, max_rate, tolerance)
    else:
        rates_df = rates_df.withColumn(
            "rate", F.least(F.lit(token_share), F.lit(max_rate)).cast("double")
        )
    rates_df = rates_df.withColumn("rate", F.expr("IF(n_tokens > 0, rate, 0D)"))
    return rates_df.withColumn(
        "copies",
        F.floor(
            F.col("rate") + deterministic_uniform(F.lit(f"mixture {seed}"), *KEY)
        ).cast("int"),
    )


def mix(
    docs: DataFrame, model: DomainModel, weights: Mapping[str, float], **options
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged once per copy assigned by ``mixture_rates``."""
    copies_df = (
        mixture_rates(docs, model, weights, **options)
        .filter("copies <> 1")
        .select(*KEY, "copies")
    )
    return unpack_rows(
        join_document_results(docs, copies_df).selectExpr(
            "row", "explode(array_repeat(0, coalesce(copies, 1)))"
        )
    )


def mixture_report(
    rates_df: DataFrame, model: DomainModel, weights: Mapping[str, float]
) -> DataFrame:
    """Summarize ``mixture_rates`` output by ``domain``: tokens before and after, ``target_share`` and ``share``."""
    tokens_before, tokens_after = _expected_tokens(
        rates_df, len(model.domains), "1D", "rate"
    )
    metrics = {
        "tokens": tokens_before,
        "expected_tokens": tokens_after,
        "target_share": _target_shares(model, weights),
        "share": tokens_after / (tokens_after.sum() or 1),
    }
    metric_cols = (
        collection_literal(values.tolist(), "array<double>").alias(name)
        for name, values in metrics.items()
    )
    report = F.arrays_zip(
        collection_literal(model.domains, "array<string>").alias("domain"), *metric_cols
    )
    return rates_df.sparkSession.range(1).select(F.inline(report))


def _target_shares(model: DomainModel, weights: Mapping[str, float]) -> np.ndarray:
    if unknown := sorted(set(weights) - set(model.domains)):
        raise ValueError(f"the model has no examples of the domains {unknown}")
    targets = np.array([weights.get(domain, 0) for domain in model.domains], float)
    if model.domains and not (
        np.isfinite(targets).all() and targets.min() >= 0 and targets.sum() > 0
    ):
        raise ValueError("weights must be finite, not negative, and not all zero")
    return targets / targets.sum()


def _max_feasible_budget(
    capacity: np.ndarray, shares: np.ndarray, is_limiting: np.ndarray
) -> float:
    """Return the largest budget all limiting domains can supply, or one that exhausts every domain if none limits."""
    is_limiting = is_limiting & (shares > 0)
    return min(
        capacity[is_limiting] / shares[is_limiting],
        default=2 * capacity.sum() / shares[shares > 0].min(),
    )


def _water_filling_budget(
    capacity: np.ndarray, shares: np.ndarray, total: float
) -> float:
    """Return the budget whose allocations, capped at ``capacity``, sum to ``total`` or else exhaust every domain."""
    budget = total
    is_capped = np.zeros(len(shares), bool)
    while (over_capacity := ~is_capped & (budget * shares > capacity)).any():
        is_capped |= over_capacity
        if shares[~is_capped].any():
            budget = (total - capacity[is_capped].sum()) / shares[~is_capped].sum()
    return budget


def _optimize_rates(
    rates_df: DataFrame,
    targets: np.ndarray,
    is_capped: np.ndarray,
    max_rate: float,
    tolerance: float,
) -> DataFrame:
    """Minimize squared error against ``targets`` by projected gradient descent, excluding capped domains.

    Documents that mostly belong to capped domains are fixed at ``max_rate``. Residuals are weighted by the inverse
    Gram matrix of the posteriors. With this preconditioning, small domains converge as fast as large ones, and a step
    size of 1 is stable, and exact unless a rate hits a bound. Each step is one aggregation with two values per domain.

    Progress slows once many rates are at a bound, so steps use Nesterov momentum, restarted whenever the loss
    increases. The same pass evaluates the step without momentum, and only that step is used to test convergence.
    """
    uncapped_idx = np.ix_(~is_capped, ~is_capped)
    preconditioner = np.zeros((len(targets), len(targets)))
    preconditioner[uncapped_idx] = np.linalg.pinv(
        _gram_matrix(rates_df, len(targets))[uncapped_idx], rcond=1e-12, hermitian=True
    )
    lower_bound = (
        F.when(_weighted_posterior_sum(is_capped) > 0.5, float(max_rate)).otherwise(0.0)
        if is_capped.any()
        else F.lit(0.0)
    )

    def gradient_step(rates: Column, tokens: np.ndarray) -> Column:
        updated = rates + _weighted_posterior_sum(preconditioner @ (targets - tokens))
        return F.least(F.greatest(updated, lower_bound), F.lit(float(max_rate)))

    def loss(tokens: np.ndarray) -> float:
        return (targets - tokens) @ preconditioner @ (targets - tokens)

    rate, (totals,) = F.col("rate"), _expected_tokens(rates_df, len(targets), "rate")
    rates_df = rates_df.withColumn("last_rate", rate)
    prev_totals = totals
    steps_since_restart = 0
    for step in count(1):
        momentum = steps_since_restart / (steps_since_restart + 3)
        next_rate = gradient_step(
            rate + momentum * (rate - F.col("last_rate")),
            totals + momentum * (totals - prev_totals),
        )
        rates_df = rates_df.withColumns(
            {
                "rate": next_rate,
                "last_rate": rate,
                "plain_rate": gradient_step(rate, totals),
            }
        )
        if step % _STEPS_PER_TABLE == 0:
            rates_df = materialize_to_disk(rates_df)
        next_totals, plain_totals = _expected_tokens(
            rates_df, len(targets), "rate", "plain_rate"
        )
        if np.abs(plain_totals - totals).max() <= tolerance * targets.sum():
            _log.info("the rates settled after %d steps", step)
            return rates_df.withColumn("rate", F.col("plain_rate")).drop(
                "last_rate", "plain_rate"
            )
        prev_totals, totals, steps_since_restart = (
            totals,
            next_totals,
            steps_since_restart + 1 if loss(next_totals) <= loss(totals) else 0,
        )


def _weighted_posterior_sum(factors: np.ndarray) -> Column:
    products = F.zip_with(
        "posteriors",
        collection_literal(factors.astype(float).tolist(), "array<double>"),
        lambda p, f: p * f,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _gram_matrix(rates_df: DataFrame, n_domains: int) -> np.ndarray:
    """Compute the token-weighted Gram matrix of the posteriors, skipping row terms that are within rounding error."""
    rows_df = rates_df.select(
        "*", F.posexplode("posteriors").alias("line", "own")
    ).filter("own > 1e-15")
    cells_df = rows_df.selectExpr(
        "line",
        "n_rows * n_tokens * own AS mass",
        "posexplode(posteriors) AS (place, other)",
    )
    gram = np.zeros((n_domains, n_domains))
    for row_idx, col_idx, total in (
        cells_df.groupBy("line", "place").agg(F.expr("sum(mass * other)")).collect()
    ):
        gram[row_idx, col_idx] = total
    return gram


def _expected_tokens(
    rates_df: DataFrame, n_domains: int, *rate_exprs: str
) -> np.ndarray:
    """Compute expected tokens per domain in a single pass, with one row per SQL expression in ``rate_exprs``."""
    mass_cols = {
        f"mass{i}": F.expr(f"n_rows * n_tokens * {rate_expr}")
        for i, rate_expr in enumerate(rate_exprs)
    }
    exploded_df = rates_df.withColumns(mass_cols).select(
        *mass_cols, F.posexplode("posteriors").alias("place", "posterior")
    )
    sums_df = exploded_df.groupBy("place").agg(
        *(F.expr(f"sum({mass_col} * posterior)") for mass_col in mass_cols)
    )
    tokens = np.zeros((len(rate_exprs), n_domains))
    # Each task emits only one partial sum per domain, so coalesce rather than run a reducer per shuffle partition.
    for domain_idx, *totals in sums_df.coalesce(
        1 + n_domains // _DOMAINS_PER_TASK
    ).collect():
        tokens[:, domain_idx] = totals
    return tokens
