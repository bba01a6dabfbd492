from collections import defaultdict
from datetime import datetime
from math import exp
from random import Random

import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF

from anteroom import Output, Site
from anteroom.learning import calibration, classifier, features, reputation
from anteroom.operators.votes import commands_to_votes
from anteroom.plans import learning
from anteroom.sources import schemas
from tests.support import content_types, table


def test_spam_model_meets_holdout_auc_and_saved_model_reproduces_scores(
    spark, data_dir, tmp_path
):
    site = Site(spark, data_dir / "sf0.1")
    scored = learning.learn_spam_scores(spark, site.folder, tmp_path).toPandas()
    assert (
        len(scored) == site.table("submissions").count()
        and scored.spam_probability.between(0, 1).all()
    )

    test = scored[scored.split == "test"]
    is_spam = test.is_spam.astype(bool)
    n_spam = test.is_spam.sum()
    auc = (
        (test.spam_probability.rank()[is_spam].sum() - n_spam * (n_spam + 1) / 2)
        / n_spam
        / (len(test) - n_spam)
    )
    run = Output(spark, tmp_path).latest()
    assert auc >= 0.8 and run.read("quality").first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )

    rescored = classifier.score_with_stored_model(
        features.submission_tokens(site.table("submissions")), run
    )
    joined = rescored.toPandas().merge(scored, on=["item_type", "id"])
    assert (joined.probability == joined.spam_probability).all()


def test_approval_model_outperforms_base_rate_on_holdout_drafts(spark, data_dir):
    scored = learning.learn_approval_odds(spark, data_dir / "sf0.1").toPandas()
    assert scored.approval_probability.between(0, 1).all()
    train, test = (
        scored[scored.split == split].astype({"was_approved": float})
        for split in ("train", "test")
    )
    brier_score = ((test.approval_probability - test.was_approved) ** 2).mean()
    assert (
        brier_score
        <= 0.7 * ((train.was_approved.mean() - test.was_approved) ** 2).mean()
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_spam_scores,
        learning.learn_approval_odds,
        learning.learn_user_moderation,
        learning.learn_voter_reputations,
    ],
)
def test_edge_case_rows_get_valid_probabilities(
    spark, hostile_folder, tiny_limits, query
):
    scored = query(spark, hostile_folder).toPandas()
    assert (
        len(scored)
        and scored.iloc[:, -1].between(0, 1).all()
        and not scored.duplicated(["item_type", "id"]).any()
    )


def test_holdout_labels_do_not_leak_and_single_class_training_succeeds(spark):
    def get_probabilities(holdout_label: bool) -> dict:
        rows = [
            (1, ["a"], True, datetime(2024, 1, 1)),
            (2, ["b"], holdout_label, None),
            (3, [], None, None),
        ]
        examples = table(
            spark,
            "id int, tokens array<string>, label boolean, made timestamp_ntz",
            rows,
        )
        run = classifier.train_and_score(
            classifier.with_split(examples, "made", datetime(2024, 2, 1)), None
        )
        return {row.split: row.probability for row in run.read("scores").collect()}

    baseline = get_probabilities(True)
    assert baseline == pytest.approx(get_probabilities(False)) and set(baseline) == {
        "train",
        "test",
        "unlabelled",
    }


def test_training_converges_to_near_zero_gradient(spark):
    rng, reg_param = Random(1), 1e-4
    rows = [
        (
            [f"t{token}" for token in range(40) if rng.random() < 2 / (2 + token)],
            "train",
        )
        for _ in range(300)
    ]
    rows = [
        (tokens, split, ("t1" in tokens) != ("t9" in tokens)) for tokens, split in rows
    ]
    examples = table(spark, "tokens array<string>, split string, label boolean", rows)
    model = LogisticRegressionModel.load(
        f"{classifier.train_and_score(examples, None, [reg_param]).folder}/model"
    )
    hashing_tf = HashingTF(numFeatures=model.numFeatures)
    index_by_token = {
        f"t{token}": hashing_tf.indexOf(f"t{token}") for token in range(40)
    }
    weights = model.coefficients.toArray()
    gradient = reg_param * weights
    for tokens, _, label in rows:
        indices = [index_by_token[token] for token in tokens]
        gradient[indices] += (
            1 / (1 + exp(-weights[indices].sum() - model.intercept)) - label
        ) / (len(rows) + 2)
    assert abs(gradient).max() < 2e-4


@pytest.fixture
def iterations(monkeypatch) -> list[int]:
    """Record the iteration count of each fit. Every iteration sends a gradient to the driver."""
    counts, original_fit = [], LogisticRegression.fit

    def fit_and_record_iterations(estimator, df):
        model = original_fit(estimator, df)
        counts.append(model.summary.totalIterations)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_record_iterations)
    return counts


def test_rare_tokens_do_not_slow_convergence(spark, iterations):
    for num_rows in (500, 10_000):
        examples = spark.range(num_rows, numPartitions=2).selectExpr(
            "transform(sequence(1, 14), n -> concat(n, '=', pmod(hash(id, n), shiftleft(1, n)))) AS tokens",
            "'train' AS split",
            "pmod(hash(id, 3), 8) + pmod(hash(id), 8) > 7 AS label",
        )
        classifier.train_and_score(examples, None, [0.1])
    assert len(iterations) == 4 and max(iterations) <= 15


def test_draft_model_converges_quickly_with_many_infrequent_authors(spark, iterations):
    history = spark.range(10_000, numPartitions=2).selectExpr(
        "'Page' AS item_type",
        "id",
        "1L AS version",
        "TIMESTAMP_NTZ '2024-01-01' AS last_edited",
        "pmod(hash(id), shiftleft(2L, int(id % 14))) AS author_id",
        *(f"string(NULL) AS {column}" for column in ("lang", "title", "body")),
        "double(id % 9) AS spam_score",
        "0D AS moderation_score",
    )
    drafts = features.draft_tokens(history, content_types(spark))
    examples = drafts.selectExpr(
        "*", "'train' AS split", "id % 9 + pmod(hash(id, 1), 9) < 8 AS label"
    )
    classifier.train_and_score(examples, None, [0.1])
    assert len(iterations) == 2 and max(iterations) <= 15


def test_isotonic_calibration_pools_across_score_ranges(spark, tiny_limits):
    rng = Random(2)
    labels = [rng.random() < i / 400 for i in range(300)]
    records = table(
        spark, schemas.RECORDS, [("Note", i, float(i), 0.0) for i in range(300)]
    )
    labels_df = table(
        spark,
        f"{schemas.KEYS}, is_spam boolean",
        [("Note", *pair) for pair in enumerate(labels)],
    )
    expected = []
    while rest := labels[len(expected) :]:
        lowest_rate, length = min(
            (sum(rest[:length]) / length, length) for length in range(1, len(rest) + 1)
        )
        expected += [lowest_rate] * length
    calibrated = (
        calibration.isotonic_probabilities(records, labels_df)
        .orderBy("spam_score")
        .collect()
    )
    assert [row.spam_probability for row in calibrated] == pytest.approx(expected)


def test_weighted_vote_outperforms_majority_vote_with_unreliable_users(spark):
    rng = Random(3)
    labels = [rng.random() < 0.5 for _ in range(600)]
    reliability = [0.95] * 8 + [0.5] * 14 + [0.2] * 2

    def simulate_vote(user: int, label: bool) -> str:
        return "approve" if label == (rng.random() < reliability[user]) else "isspam"

    rows = [
        (
            record_id * 100 + user,
            "Note",
            record_id,
            "any",
            simulate_vote(user, label),
            user,
        )
        for record_id, label in enumerate(labels)
        for user in rng.sample(range(len(reliability)), 7)
    ]
    records = table(
        spark,
        schemas.KEYS,
        [("Note", record_id) for record_id in range(len(labels) + 1)],
    )
    commands = table(spark, f"{schemas.COMMANDS}, moderator_id bigint", rows * 2)
    votes = reputation.get_active_votes(records, commands_to_votes(commands))
    reputations = reputation.learn_reputations(votes)
    weights = [row.weight for row in reputations.orderBy("user_id").collect()]
    assert min(weights[:8]) > max(weights[8:])

    *scored, unvoted = (
        reputation.weighted_scores(records, votes, reputations).orderBy("id").collect()
    )
    weighted_correct = sum(
        (row.moderation_score > 0) == label for row, label in zip(scored, labels)
    )
    majority_correct = sum(
        (row.votes_for > row.votes_against) == label
        for row, label in zip(scored, labels)
    )
    assert weighted_correct >= majority_correct + 0.1 * len(labels)
    assert (unvoted.moderation_score, unvoted.approval_probability) == (0, 0.5)


def test_learned_reputations_are_a_fixed_point_of_the_reference_update(spark, data_dir):
    site = Site(spark, data_dir / "sf0.001")
    votes = reputation.get_active_votes(
        site.table("submissions"), site.table("user_votes")
    )
    reputations = {
        row.user_id: row for row in reputation.learn_reputations(votes).collect()
    }
    votes_by_record = defaultdict(dict)
    posteriors = defaultdict(list)
    for row in votes.collect():
        votes_by_record[row.item_type, row.id][row.user_id] = row.vote
    for record_votes in (
        record_votes
        for record_votes in votes_by_record.values()
        if len(record_votes) > 1
    ):
        for user, vote in record_votes.items():
            support = sum(
                vote * v * reputations[other].weight
                for other, v in record_votes.items()
                if other != user
            )
            posteriors[user].append(3 / (3 + exp(-support)))
    assert posteriors and all(
        row.reliability
        == pytest.approx(
            (sum(posteriors[user]) + 3.75) / (len(posteriors[user]) + 5), abs=2e-3
        )
        for user, row in reputations.items()
    )
