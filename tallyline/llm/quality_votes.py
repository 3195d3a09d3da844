"""Text quality by weak supervision: rules vote or abstain, and their accuracies are learned without labels.

Measures of each text give the votes. Expectation-maximisation over the counts of each
combination of votes estimates how often texts are good, and how often each rule is right
about good and bad ones. A text's posterior probability of being good replaces a filter
that every rule must pass, so one rule's false alarm does not reject a clean text.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words that must repeat together
PLAIN = r"^[\"'(]?[\p{L}\p{M}'-]+[.,;:!?\"')]*$"  # a word of letters, perhaps with punctuation around it
ROUNDS = 100


class Rule(NamedTuple):
    """Votes that a text is good where ``good`` holds, bad where ``bad`` does, and else abstains."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("enough_words", "n_words >= 40", "n_words < 20"),
    Rule("word_length", "word_chars between 3 * n_words and 10 * n_words", "word_chars not between 2.5 * n_words and 14 * n_words"),
    Rule("few_symbols", "20 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    Rule("plain_words", "5 * n_plain_words >= 4 * n_words", "5 * n_plain_words < 3 * n_words"),
    Rule("new_lines", "n_lines > 1 and 20 * n_dup_lines <= n_lines", "n_lines > 1 and 5 * n_dup_lines > n_lines"),
    Rule("new_phrases", "n_words >= 20 and 50 * n_repeat_words <= n_words", "10 * n_repeat_words > n_words"),
    Rule("many_words", "n_words >= 20 and 3 * n_distinct_words >= sqrt(n_words) * 4", "5 * n_distinct_words < sqrt(n_words) * 4"),
)
# What is believed before any vote is counted: a rule passes nearly all good texts but finds only
# some of the bad ones, as each looks for one fault. It weighs as much as the votes themselves, since
# rules that look for common faults would otherwise outvote the one that finds a rare fault.
PASSES_GOOD, FINDS_BAD, GOOD = 0.97, 0.4, 0.85
LEAST_WEIGHT = 50.0


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with counts of each whole text: words and what repeats among them.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_plain_words`` (letters, perhaps with punctuation around them), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one), ``n_distinct_words``
    and ``n_repeat_words`` (words in runs of five that occur twice or more). All are 0 for a
    null or empty text; columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = documents.withColumns({
        "_words": F.filter(F.split(whole, SPACE), lambda word: word != ""),
        "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    counted = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_plain_words": F.size(F.filter("_words", lambda word: word.rlike(PLAIN))).cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
        "_runs": _runs(F.col("_words")),
    })
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    marked = counted.withColumn("_sorted", F.when(repeats, _by_value(F.col("_runs"))))
    words = F.when(F.col("_sorted").isNotNull(), _covered(F.col("_sorted"))).otherwise(F.lit(0)).cast("long")
    return marked.withColumn("n_repeat_words", words).drop("_words", "_lines", "_runs", "_sorted")


def _runs(words: Column) -> Column:
    """A hash of each run of five words."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))
    return F.transform(firsts, lambda word, k: F.xxhash64(word, *(F.get(words, k + n) for n in range(1, WINDOW))))


def _by_value(runs: Column) -> Column:
    return F.array_sort(F.transform(runs, lambda run, k: F.struct(run.alias("run"), k.alias("at"))))


def _covered(ordered: Column) -> Column:
    """Words that lie in any repeated run."""

    def repeated(x: Column, k: Column) -> Column:
        after = F.coalesce(F.get(ordered, k + 1)["run"] == x["run"], F.lit(False))
        return after | F.coalesce(F.when(k > 0, F.get(ordered, k - 1)["run"] == x["run"]), F.lit(False))

    starts = F.array_sort(F.transform(F.filter(ordered, repeated), lambda x: x["at"]))

    def step(state: Column, at: Column) -> Column:
        new = at + WINDOW - F.greatest(at, state["end"])
        return F.struct((at + WINDOW).alias("end"), (state["words"] + new).alias("words"))

    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(starts, none, step, lambda state: state["words"])


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """An array with 1 (good), -1 (bad) or 0 (abstains) for each rule."""
    return F.array(*(F.when(F.expr(r.bad), -1).when(F.expr(r.good), 1).otherwise(0) for r in rules))


def learned(counts: dict[tuple[int, ...], int]) -> tuple[float, list[tuple[float, float]]]:
    """The log-odds of a good text, and for each rule what a good and a bad vote add to them.

    ``counts`` holds how many texts cast each combination of votes.
    """
    rules = len(next(iter(counts), ()))
    good, right = GOOD, [(PASSES_GOOD, FINDS_BAD)] * rules
    total = sum(counts.values())
    weights = _weights(good, right)
    for _ in range(ROUNDS):
        posterior = {v: _probability(v, *weights) for v in counts}
        mass = sum(n * posterior[v] for v, n in counts.items())
        good = (mass + GOOD * LEAST_WEIGHT) / (total + LEAST_WEIGHT)
        right = []
        for k in range(rules):
            said = {s: [0.0, 0.0] for s in (1, -1)}
            for v, n in counts.items():
                if v[k]:
                    said[v[k]][0] += n * posterior[v]
                    said[v[k]][1] += n * (1 - posterior[v])
            shares = []
            for kind, vote, believed in ((0, 1, PASSES_GOOD), (1, -1, FINDS_BAD)):
                votes_cast = said[1][kind] + said[-1][kind]
                weight = votes_cast + LEAST_WEIGHT
                shares.append((said[vote][kind] + believed * weight) / (votes_cast + weight))
            right.append(tuple(shares))
        weights = _weights(good, right)
    return weights


def _weights(good: float, right: list[tuple[float, float]]) -> tuple[float, list[tuple[float, float]]]:
    # A rule never counts against its own vote, however odd the data.
    rules = [(max(0.0, math.log(g / (1 - b))), min(0.0, math.log((1 - g) / b))) for g, b in right]
    return math.log(good / (1 - good)), rules


def _probability(vote: tuple[int, ...], odds: float, rules: list[tuple[float, float]]) -> float:
    odds += sum(up if v > 0 else down for v, (up, down) in zip(vote, rules, strict=True) if v)
    return 1 / (1 + math.exp(-odds))


def judged(measures: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` with ``p_good``, the posterior probability that the text is good.

    ``measures`` should be a stored table, as it is read twice. At most three to the power of
    the number of rules combinations of votes reach the driver, whatever the input's size.
    """
    voted = measures.withColumn("_votes", votes(rules))
    counts = {tuple(r[0]): r[1] for r in voted.groupBy("_votes").count().collect()}
    odds, weights = learned(counts)
    for k, (up, down) in enumerate(weights):
        vote = F.col("_votes")[k]
        odds = odds + F.when(vote > 0, up).when(vote < 0, down).otherwise(0.0)
    return voted.withColumn("p_good", 1 / (1 + F.exp(-F.lit(odds) if isinstance(odds, float) else -odds))).drop("_votes")
