"""Quality rules under weak supervision.

Each rule votes that a document is good, votes that it is bad, or abstains.
Expectation-maximisation estimates from all votes how accurate each rule is, and a
document stays if its posterior probability of being good is high enough; it needn't
pass every rule.  Everything that touches documents is a column expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import written

_SYMBOL = "[#*$%&|<>]"
#: White space besides the line break and the plain space.
_OTHER_SPACE = "\t\x0b\x0c\r"


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _without(text: Column, parts, instead: str = "") -> Column:
    for part in parts:
        text = F.replace(text, F.lit(part), F.lit(instead))
    return text


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Windows are sorted by hash, with the position in the lowest bits, so equal ones
    become neighbours.  Neighbours are compared word by word, and the covered words
    follow from the sorted positions.
    """
    n = F.size(words)
    # the lowest bits that hold any position
    return _let((F.pow(F.lit(2), F.ceil(F.log2(n + F.lit(1.0)))) - 1).cast("long"), lambda mask: _covered(words, n, mask))


def _covered(words: Column, n: Column, mask: Column) -> Column:
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    high = F.bitwise_not(mask)
    places = F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
    keys = F.sort_array(F.transform(places, lambda i: window(i).bitwiseAND(high).bitwiseOR(i)))

    def with_equal_neighbour(keys: Column, same) -> Column:
        beside = lambda key, i: F.coalesce(same(key, F.get(keys, i + 1)), F.lit(False)) | F.coalesce(
            same(key, F.get(keys, i - 1)), F.lit(False)
        )
        return F.filter(keys, beside)

    def same_words(a: Column, b: Column) -> Column:
        at = lambda key, k: F.get(words, key.bitwiseAND(mask).cast("int") + k)
        return (at(a, 0) == at(b, 0)) & (at(a, 1) == at(b, 1)) & (at(a, 2) == at(b, 2))

    likely = _let(keys, lambda x: with_equal_neighbour(x, lambda a, b: a.bitwiseXOR(b).between(0, mask)))
    sure = _let(likely, lambda x: with_equal_neighbour(x, same_words))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda done, p: F.struct(p.alias("last"), (done["n"] + F.least(F.lit(3).cast("long"), p - done["last"])).alias("n"))
    return F.aggregate(
        F.sort_array(F.transform(sure, lambda key: key.bitwiseAND(mask))), start, step, lambda done: done["n"]
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at, for every row; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = _without(text, "\n" + _OTHER_SPACE, " ")
    words = F.array_remove(F.split(plain, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" " + _OTHER_SPACE)) != "")
    return docs.select(
        "doc_id",
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("w"),
        _let(
            plain,
            lambda x: F.struct(
                F.length(F.replace(x, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
                _count(x, _SYMBOL).alias("n_symbols"),
                # words that end in a symbol
                _count(x, _SYMBOL + "(?: |$)").alias("n_marked"),
                _count(x, "[A-Z]").alias("n_capitals"),
                _count(x, "!").alias("n_shouts"),
            ),
        ).alias("c"),
        _let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("l"),
    ).select("doc_id", "w.*", "c.*", "l.*")


class Rule(NamedTuple):
    """Votes bad where ``bad`` holds, else good where ``good`` does, else abstains."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    Rule("length", "n_words < 50", "n_words >= 100"),
    Rule("word_length", "word_chars > 15 * n_words or word_chars < 2 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("marked_words", "5 * n_marked > n_words"),
    Rule("repeats", "10 * n_repeat_words > 3 * n_words"),
    Rule("lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "10 * n_capitals > 3 * word_chars"),
    Rule("shouts", "10 * n_shouts > n_words"),
    Rule("variety", "10 * n_distinct < n_words", "4 * n_distinct >= n_words or n_words > 2000"),
)


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of each rule's vote: 0 bad, 1 good, 2 for none."""
    return F.array(*(F.expr(f"case when {r.bad} then 0 when {r.good} then 1 else 2 end") for r in rules))


#: What is expected of a rule before any vote is seen: its chances of voting bad or good,
#: or abstaining, about a bad document and about a good one.
EXPECTED = ((0.16, 0.42, 0.42), (0.005, 0.5, 0.495))


class Accuracies(NamedTuple):
    """The share of good documents, and for each rule the chances of its three votes
    about bad documents and about good ones."""

    good: float
    rules: list[tuple[tuple[float, ...], tuple[float, ...]]]

    def weight(self, rule: int, vote: int) -> float:
        """What a vote adds to the log odds of a good document."""
        of_bad, of_good = self.rules[rule]
        return math.log(of_good[vote] / of_bad[vote])

    def odds(self, pattern: list[int]) -> float:
        return math.log(self.good / (1 - self.good)) + sum(self.weight(j, v) for j, v in enumerate(pattern))


def fit_accuracies(
    patterns: list[tuple[list[int], int]], good: float = 0.85, trust: float = 0.1, rounds: int = 100
) -> Accuracies:
    """Expectation-maximisation over the distinct vote patterns and their counts.

    It starts from ``EXPECTED`` and a share of ``good`` documents, which keep counting
    as much as ``trust`` times the documents seen; so a rule whose votes agree with no
    other rule keeps a modest say.
    """
    k = len(patterns[0][0]) if patterns else 0
    prior = [trust * sum(n for _, n in patterns) * share for share in (1 - good, good)]
    now = Accuracies(good, [EXPECTED] * k)
    for _ in range(rounds if k else 0):
        total = list(prior)
        seen = [[[prior[y] * x for x in EXPECTED[y]] for y in (0, 1)] for _ in range(k)]
        for pattern, n in patterns:
            p = 1 / (1 + math.exp(-max(-50.0, min(50.0, now.odds(pattern)))))
            for y, share in ((0, n * (1 - p)), (1, n * p)):
                total[y] += share
                for j, v in enumerate(pattern):
                    seen[j][y][v] += share
        now = Accuracies(
            total[1] / sum(total), [tuple(tuple(x / total[y] for x in rule[y]) for y in (0, 1)) for rule in seen]
        )
    return now


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least: float = 0.5) -> DataFrame:
    """Measures, votes and posterior quality of every row.

    Returns ``doc_id``, the measures, ``votes``, ``quality`` (the probability of a good
    document) and ``passed`` (``quality >= least``).  Other columns are ignored.
    """
    measured = written(measure(docs).withColumn("votes", votes(rules)), "measures")
    # at most three votes to the power of the number of rules
    patterns = [(r.votes, r["count"]) for r in measured.groupBy("votes").count().collect()]
    fitted = fit_accuracies(sorted(patterns))
    odds = F.lit(math.log(fitted.good / (1 - fitted.good)))
    for j in range(len(fitted.rules)):
        odds = odds + F.array(*(F.lit(fitted.weight(j, v)) for v in range(3)))[F.col("votes")[j]]
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("passed", F.col("quality") >= least)


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it stays."""
    judged = judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & F.col("passed")).alias("kept"),
        "quality",
    )
