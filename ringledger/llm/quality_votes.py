"""Document quality from rules that vote or abstain.

No single rule decides.  Expectation maximisation estimates how often each
rule is right from how the rules agree over the whole corpus, and a document
is kept when its posterior probability of being good is at least one half.
Everything runs as SQL expressions; the estimate works on the counts of vote
patterns, of which there are at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.staging import row_key, staged
from ringledger.llm.text_signals import text_signals

# Each rule votes 1 (good) or -1 (bad) where its condition holds, else abstains.
VOTES = {
    "symbols": (-1, "10 * n_symbols > n_words"),
    "repetition": (-1, "10 * n_repeat_words > 3 * n_words"),
    "repeated_lines": (-1, "10 * n_dup_lines > 3 * n_lines"),
    "capitals": (-1, "10 * n_capitals > 3 * word_chars"),
    "exclamations": (-1, "4 * n_marks > n_words"),
    "unfinished_lines": (-1, "2 * n_ended < n_lines"),
    "word_length": (-1, "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    "sentences": (1, "n_symbols = 0 and n_lines > 0 and n_ended = n_lines and 10 * word_chars between 35 * n_words and 63 * n_words"),
    "variety": (1, "n_words >= 50 and n_dup_lines = 0 and n_symbols = 0 and 20 * n_repeat_words <= n_words"),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class VoteModel:
    """How often each rule is right when it votes, and the share of good
    documents to assume before any vote."""

    accuracy: dict[str, float]
    good: float = 0.5

    def posterior(self) -> Column:
        """Probability that a row with these votes is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, right in self.accuracy.items():
            odds = odds + F.col(f"vote_{rule}") * math.log(right / (1 - right))
        return 1 / (1 + F.exp(-odds))


def estimate(patterns: DataFrame, rules: list[str], rounds: int = 50, change: float = 1e-4) -> VoteModel:
    """Fit the rules' accuracies to vote patterns with their count ``n``.

    Ten made-up votes, eight of them right, steady each rule; without any
    documents they are the estimate.  No rule counts as worse than chance, and
    the share of good documents stays fixed: left free, it would drift to one
    on a mostly good corpus and outvote every rule.
    """
    model = VoteModel({rule: 0.8 for rule in rules})
    for _ in range(rounds):
        good = F.col("n") * model.posterior()
        sums = []
        for rule in rules:
            vote = F.col(f"vote_{rule}")
            sums += [F.sum(F.when(vote > 0, good).when(vote < 0, F.col("n") - good).otherwise(0)).alias(f"right_{rule}"),
                     F.sum(F.when(vote != 0, F.col("n")).otherwise(0)).alias(f"cast_{rule}")]
        got = patterns.agg(*sums).first()
        fitted = VoteModel({rule: max(0.5, ((got[f"right_{rule}"] or 0) + 8) / ((got[f"cast_{rule}"] or 0) + 10))
                            for rule in rules})
        moved = max(abs(fitted.accuracy[r] - model.accuracy[r]) for r in rules)
        model = fitted
        if moved < change:
            break
    return model


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its ID, the counts in ``COUNTS``, ``base_failed``,
    ``probability`` and ``kept``.

    A text fails outright with fewer than 50 words or with over half of its
    words in repeated 3-word windows, so NULL and empty texts fail.  Repeated
    rows and NULL IDs each keep their row; other columns are ignored.
    """
    votes = {f"vote_{rule}": F.when(F.expr(condition), vote).otherwise(0) for rule, (vote, condition) in VOTES.items()}
    judged = staged(text_signals(docs, id_col, text_col).withColumns(votes).select(id_col, *COUNTS, *votes), "quality-votes")
    patterns = staged(judged.groupBy(*votes).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(id_col, *COUNTS, failed.alias("base_failed"),
                         estimate(patterns, list(VOTES)).posterior().alias("probability")
                         ).withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their columns."""
    rows = docs.withColumn("_row", row_key(id_col, text_col))
    good = judge_quality(rows.select("_row", text_col), "_row", text_col).where("kept").select("_row").distinct()
    return rows.join(good, "_row", "left_semi").drop("_row")
