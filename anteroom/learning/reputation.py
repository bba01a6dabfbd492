"""Community moderation: votes weighted by user reputations that are learned from the votes themselves.

Each user is assumed to vote correctly with a user-specific probability (the one-coin variant of
Dawid and Skene, 1979). Reputations and consensus are estimated alternately. Each vote is compared with
the leave-one-out consensus, so users cannot gain reputation by agreeing with themselves.
"""

from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anteroom.operators.votes import VOTER_KEY, get_latest_votes
from anteroom.rules import KEY
from anteroom.scale.lineage import (
    checkpoint_rows,
    materialize_to_disk,
    parked_and_counted,
    checkpoint_with_partitioning,
)
from anteroom.scale.skew import HeavyKeys, lookup_join

# Prior for every user: the number of pseudo-votes and the fraction of them that are correct.
_PRIOR_VOTES = 5
_PRIOR_RELIABILITY = 0.75
_PRIOR_WEIGHT = log(_PRIOR_RELIABILITY / (1 - _PRIOR_RELIABILITY))

# Target votes per block. This bounds task memory: a task holds one block's user weights, at most one per vote.
_BLOCK_VOTES = 2**20


def get_active_votes(records: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each user's latest ``vote`` on each existing record, excluding withdrawn votes."""
    active_votes = get_latest_votes(votes).filter("vote <> 0").drop("vote_id")
    return checkpoint_rows(
        HeavyKeys(votes, KEY).join(
            active_votes, records.select(KEY), "left_semi", ["user_id"]
        )
    )


def learn_reputations(votes: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Estimate each user's ``reliability`` and use its log-odds as their vote ``weight``.

    Weights are clamped at zero for users who are wrong more often than right, so deliberately bad votes
    have no influence. Iterates until every reliability is within ``tolerance`` of the value re-estimated
    from the other users' votes.
    """
    partitioned_votes = _PartitionedVotes(votes)
    reputations = partitioned_votes.judged_equally().join(
        partitioned_votes.blocks_of_users().hint("merge"), "user_id"
    )
    reputations = materialize_to_disk(reputations.withColumn("gap", F.lit(0.0)))
    step_size = 1.0
    while True:
        previous = reputations.selectExpr(
            "user_id", "blocks", "reliability AS old", "gap AS old_gap"
        )
        estimates = partitioned_votes.judged_by(_with_weight(reputations)).join(
            previous.hint("merge"), "user_id"
        )
        residuals = estimates.withColumn("gap", F.expr("reliability - old"))
        reputations, (n_unconverged, n_oscillating) = parked_and_counted(
            residuals.withColumn(
                "reliability", F.col("old") + step_size * F.col("gap")
            ),
            f"abs(gap) > {tolerance}D",
            f"abs(gap) > {tolerance}D AND try_divide(gap, old_gap) < -0.5",
        )
        if not n_unconverged:
            return _with_weight(reputations.select("user_id", "votes", "reliability"))
        # Mutually dependent estimates can oscillate; a smaller step size damps the oscillation.
        step_size = min(1.0, step_size * (1.1 - 0.6 * n_oscillating / n_unconverged))


def weighted_scores(
    records: DataFrame, votes: DataFrame, reputations: DataFrame
) -> DataFrame:
    """Return each record's vote counts, weighted vote sum (``moderation_score``) and approval probability."""
    totals = (
        lookup_join(
            votes, reputations.select("user_id", "weight"), ["user_id"], "inner", KEY
        )
        .groupBy(KEY)
        .agg(
            F.expr("count_if(vote > 0) AS votes_for"),
            F.expr("count_if(vote < 0) AS votes_against"),
            F.expr("round(sum(vote * weight), 9) AS moderation_score"),
        )
    )
    return (
        records.select(KEY)
        .join(totals, KEY, "left")
        .fillna(0)
        .withColumn("approval_probability", F.expr("1 / (1 + exp(-moderation_score))"))
    )


class _PartitionedVotes:
    """Votes partitioned into blocks by record key once and reused across iterations.

    Each iteration shuffles a user's weight to the blocks they voted in and gets one partial sum back from each.
    Only heavy record keys are salted across blocks, by user ID, and their totals are broadcast.
    """

    def __init__(self, votes: DataFrame):
        votes = votes.select(*VOTER_KEY, "vote").dropna(subset=VOTER_KEY)
        self._busy = HeavyKeys(votes, KEY)
        self._blocks = max(
            votes.sparkSession.sparkContext.defaultParallelism,
            ceil(votes.count() / _BLOCK_VOTES),
        )
        block_id = F.pmod(
            F.xxhash64(*KEY, F.expr("IF(busy, user_id, NULL)")), F.lit(self._blocks)
        ).cast("int")
        partitioned = self._dealt(
            self._busy.mark(votes, "busy").withColumn("block", block_id)
        )
        self._votes = checkpoint_with_partitioning(
            partitioned.sortWithinPartitions("block", *KEY)
        )

    def blocks_of_users(self) -> DataFrame:
        """Return the ``blocks`` that contain each user's votes."""
        user_blocks = self._votes.select("block", "user_id").distinct()
        return user_blocks.groupBy("user_id").agg(
            F.expr("collect_list(block) AS blocks")
        )

    def judged_equally(self) -> DataFrame:
        """Estimate initial reputations, giving every user the prior weight."""
        return self._judged_by_others(
            self._votes.withColumn("weight", F.lit(_PRIOR_WEIGHT))
        )

    def judged_by(self, users: DataFrame) -> DataFrame:
        """Re-estimate reputations, given each user's current ``weight`` and ``blocks``."""
        weights = self._dealt(
            users.selectExpr("explode(blocks) AS block", "user_id", "weight")
        )
        return self._judged_by_others(
            self._votes.join(weights.hint("shuffle_hash"), ["block", "user_id"])
        )

    def _judged_by_others(self, weighted_votes: DataFrame) -> DataFrame:
        """Estimate reputations from each vote's probability of being correct, given the record's other weighted votes."""
        prob_correct = F.expr(
            f"IF(voters > 1, 1 / (1 + exp(weight - vote * total - {_PRIOR_WEIGHT}D)), NULL)"
        )
        correct_votes = (
            f"coalesce(sum(is_right), 0) + {_PRIOR_VOTES * _PRIOR_RELIABILITY}D"
        )
        reliability = F.expr(
            f"({correct_votes}) / (count(is_right) + {_PRIOR_VOTES}) AS reliability"
        )
        return (
            self._with_totals(weighted_votes)
            .withColumn("is_right", prob_correct)
            .groupBy("user_id")
            .agg(F.expr("count(*) AS votes"), reliability)
        )

    def _with_totals(self, weighted_votes: DataFrame) -> DataFrame:
        aggs = {"total": F.expr("sum(vote * weight)"), "voters": F.expr("count(*)")}
        window = Window.partitionBy("block", *KEY)
        unsalted = weighted_votes.filter("NOT busy").withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )
        if not self._busy:
            return unsalted
        salted = weighted_votes.filter("busy")
        totals = salted.groupBy(KEY).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return unsalted.unionByName(salted.join(F.broadcast(totals), KEY))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._blocks, "block")


def _with_weight(reputations: DataFrame) -> DataFrame:
    return reputations.withColumn(
        "weight", F.expr("greatest(ln(reliability / (1 - reliability)), 0D)")
    )
