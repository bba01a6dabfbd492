"""A naive Bayes classifier that predicts per-domain probabilities for each document."""

import json
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.llm.corpus import (
    KEY,
    bind,
    corpus_work,
    document_key,
    sample_per_label,
    words,
)
from anteroom.scale.lineage import (
    materialize_to_disk,
    parked_and_counted,
    new_scratch_path,
)
from anteroom.scale.skew import lookup_join

NUM_BUCKETS = 2**16
EXAMPLES_PER_DOMAIN = 1000
BROADCAST_CELLS = 2**22

_SMOOTHING = 0.1
_DOMAINS_PER_PANEL = 16
_HOLDOUT_MODULUS = 5
_TEMPERATURES = [2 ** (step / 2) for step in range(-12, 13)]


class DomainModel(NamedTuple):
    """A fitted model: sorted domain names, log priors, a lift ``table`` with ``n_rows`` rows, and a temperature.

    Domains are grouped into panels of 16. The table has a row for each word hash ``bucket`` and each ``panel`` in
    which it was observed. ``lifts`` holds the bucket's log-likelihood ratio against an unseen word for each domain
    in the panel.
    """

    domains: list[str]
    log_priors: list[float]
    table: DataFrame
    n_rows: int
    temperature: float = 1.0


def fit_domains(
    examples: DataFrame, examples_per_domain: int = EXAMPLES_PER_DOMAIN
) -> DomainModel:
    """Fit the classifier on a sample of at most ``examples_per_domain`` distinct ``text`` values per ``domain``.

    Supports any number of domains. Examples with no domain or no words are ignored. Each domain's word distribution is
    smoothed with a uniform distribution, using the same weight for all so that rare words do not bias the prediction.
    Priors are proportional to sample sizes. The temperature is calibrated on an 80/20 train/holdout split.
    """
    table_path = new_scratch_path(examples.sparkSession)
    valid_examples = examples.select(
        F.col("domain").cast("string").alias("label"), "text"
    ).filter(F.col("text").rlike(r"\S"))
    with corpus_work(examples.sparkSession):
        is_holdout = F.pmod(F.xxhash64("draw"), F.lit(_HOLDOUT_MODULUS)) == 0
        sample = sample_per_label(
            valid_examples, "text", examples_per_domain
        ).withColumn("held_back", is_holdout)
        counts = materialize_to_disk(
            sample.select(
                "label",
                "held_back",
                F.posexplode(words("text")).alias("position", "word"),
            )
            .groupBy("label", _bucket().alias("bucket"))
            .agg(
                *map(
                    F.expr,
                    (
                        "count(*) AS n",
                        "count_if(NOT held_back) AS trial",
                        "count_if(position = 0) AS texts",
                    ),
                )
            )
        )
        totals = sorted(counts.groupBy("label").sum("n", "trial", "texts").collect())
        domains = [row[0] for row in totals]
        log_priors = [log(row[3]) for row in totals]
        table, (n_rows,) = parked_and_counted(
            _build_lift_table(counts, "n", {row[0]: row[1] for row in totals}), "true"
        )
        model = DomainModel(
            domains, log_priors, materialize_to_disk(table, table_path), n_rows
        )
        if len(domains) < 2:
            return model
        calibration_model = model._replace(
            table=_build_lift_table(counts, "trial", {row[0]: row[2] for row in totals})
        )
        has_training_data = F.col("label").isin([row[0] for row in totals if row[2]])
        return model._replace(
            temperature=_calibrate_temperature(
                calibration_model, sample.filter(F.col("held_back") & has_training_data)
            )
        )


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each document's key, ``doc_id``, ``n_rows``, ``n_tokens`` (word count) and ``posteriors``.

    The result has one row per document, with posteriors ordered as in ``model.domains``. ``domain`` is the most
    probable domain, with ties broken alphabetically.

    Words are not independent, so plain naive Bayes is overconfident on long texts. To compensate, the evidence is
    averaged over all words and divided by the model's temperature. Texts with no words fall back to the priors.
    """
    scored = _compute_evidence(
        docs.select(*document_key(), "doc_id", "text"), [*KEY, "doc_id"], model
    )
    predictions = scored.withColumn(
        "posteriors", _posteriors(model, F.lit(model.temperature))
    ).drop("evidence")
    argmax_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    return predictions.withColumn(
        "domain",
        F.get(collection_literal(model.domains, "array<string>"), argmax_index),
    )


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _build_lift_table(
    counts: DataFrame, count_col: str, totals: dict[str, int]
) -> DataFrame:
    """Build the lift table from ``count_col``. Panel 0 includes every observed bucket so that it counts every token."""
    domain_lookup = collection_literal(
        {name: (i, total) for i, (name, total) in enumerate(totals.items())},
        "map<string, array<long>>",
    )
    domain_index, total = (domain_lookup[F.col("label")][i] for i in range(2))
    lift = F.log1p(
        (1 - _SMOOTHING) / _SMOOTHING * NUM_BUCKETS * F.col(count_col) / total
    )
    bucket_lifts = counts.filter(f"{count_col} > 0").select(
        "bucket", domain_index.alias("number"), lift.alias("lift")
    )
    panel_width = min(len(totals), _DOMAINS_PER_PANEL)
    lift_exprs = (
        F.expr(f"sum(IF(number = {_DOMAINS_PER_PANEL} * panel + {slot}, lift, 0))")
        for slot in range(panel_width)
    )
    return (
        bucket_lifts.withColumn(
            "panel",
            F.expr(
                f"explode(array_distinct(array(0L, number DIV {_DOMAINS_PER_PANEL})))"
            ),
        )
        .groupBy("bucket", "panel")
        .agg(F.array(*lift_exprs).cast("array<double>").alias("lifts"))
    )


def _compute_evidence(
    texts: DataFrame, keys: list[str], model: DomainModel
) -> DataFrame:
    """Compute ``n_rows``, ``n_tokens`` and ``evidence`` (the mean token lift for each domain) per key."""
    n_domains = len(model.domains)
    panel_width = min(n_domains, _DOMAINS_PER_PANEL)
    tokens = texts.select(
        *keys, F.posexplode_outer(words("text")).alias("position", "word")
    )
    tokens = tokens.select(
        *keys, "position", F.when(F.col("word").isNotNull(), _bucket()).alias("bucket")
    )
    if model.n_rows * panel_width <= BROADCAST_CELLS:
        tokens = tokens.join(F.broadcast(model.table), "bucket", "left")
    else:
        tokens = lookup_join(tokens, model.table, ["bucket"], "left", keys)
    lift_sums = tokens.groupBy(*keys, F.expr("coalesce(panel, 0) AS panel")).agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS n_rows"),
        F.expr("coalesce(max(position) + 1L, 0L) AS n_tokens"),
        F.array(*(F.expr(f"sum(lifts[{slot}])") for slot in range(panel_width)))
        .cast("array<double>")
        .alias("sums"),
    )
    if n_domains > panel_width:
        ordered_sums_sql = f"""flatten(transform(sequence(0L, {ceil(n_domains / panel_width) - 1}L),
            panel -> coalesce(by_panel[panel], array_repeat(0D, {panel_width}))))"""
        count_exprs = "max(n_rows) AS n_rows", "max(n_tokens) AS n_tokens"
        lift_sums = (
            lift_sums.groupBy(keys)
            .agg(
                *map(F.expr, count_exprs),
                F.expr(
                    "map_from_entries(collect_list(struct(panel, sums))) AS by_panel"
                ),
            )
            .withColumn("sums", F.expr(f"slice({ordered_sums_sql}, 1, {n_domains})"))
        )
    mean_lifts_sql = (
        "transform(sums, total -> coalesce(try_divide(total, n_rows * n_tokens), 0D))"
    )
    return lift_sums.selectExpr(
        *keys, "n_rows", "n_tokens", f"{mean_lifts_sql} AS evidence"
    )


def _posteriors(model: DomainModel, temperature: Column) -> Column:
    def softmax(logits: Column) -> Column:
        exp_logits = bind(
            F.array_max(logits),
            lambda max_logit: F.transform(
                logits, lambda logit: F.exp(logit - max_logit)
            ),
        )
        return bind(exp_logits, normalize)

    def normalize(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)
        return bind(
            total,
            lambda denominator: F.transform(
                weights, lambda weight: weight / denominator
            ),
        )

    log_priors = collection_literal(model.log_priors, "array<double>")
    return bind(
        F.zip_with(
            "evidence",
            log_priors,
            lambda mean_lift, log_prior: mean_lift / temperature + log_prior,
        ),
        softmax,
    )


def _calibrate_temperature(model: DomainModel, examples: DataFrame) -> float:
    """Return the temperature that minimizes log loss on ``examples``, preferring the highest among near ties."""
    label_position = F.array_position(
        collection_literal(model.domains, "array<string>"), F.col("label")
    ).cast("int")
    label_probability = F.element_at(
        _posteriors(model, F.col("temperature")), label_position
    )
    losses = dict(
        _compute_evidence(examples, ["label", "draw"], model)
        .withColumn(
            "temperature", F.explode(collection_literal(_TEMPERATURES, "array<double>"))
        )
        .groupBy("temperature")
        .agg(F.avg(-F.log(label_probability + 1e-300)))
        .collect()
    )
    return max(
        (
            temperature
            for temperature, loss in losses.items()
            if loss <= min(losses.values()) + 1e-9
        ),
        default=1.0,
    )


def _bucket() -> Column:
    return F.pmod(F.hash("word"), F.lit(NUM_BUCKETS))
