"""Quality rules that vote, weighed by weak supervision.

Each rule looks at one measure of a document and votes *good*, *bad* or
abstains.  Expectation-maximisation over the counts of vote patterns estimates
how each rule votes on good and on bad documents, without any labels; a
document's posterior probability of being good then replaces the usual "must
pass every rule".  A rule may therefore be strict: where it often speaks against
documents that all others like, such as those with one repeated line, its vote
comes to count for little.  Measures, votes and posteriors are column expressions; only
the pattern counts (at most 3 to the number of rules) reach the Python driver.

Defined results for odd rows: a null or blank text has no words and fails the
base rules; repeated rows are judged each on its own; an empty table gives an
empty result.  Columns of the input that share a name with a result are
replaced by the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.staging import stage, table

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_symbol_runs")

#: (name, measure as SQL, bad from, good up to): a vote is bad at or above the first bound, good at or below the second.
RULES = (
    ("symbols", "n_symbols / word_chars", 0.05, 0.01),
    ("repeated_words", "n_repeat_words / n_words", 0.3, 0.1),
    ("duplicate_lines", "n_dup_lines / n_words", 1e-9, 0.0),
    ("symbol_runs", "n_symbol_runs / n_words", 0.2, 0.05),
    ("capitals", "n_capitals / word_chars", 0.4, 0.15),
    ("short_words", "n_words / word_chars", 0.5, 0.35),
    ("long_words", "word_chars / n_words", 14.0, 10.0),
)


@dataclass(frozen=True)
class VoteModel:
    """Prior probability of a good document and, per rule, vote -> log odds of good."""

    prior: float
    log_odds: dict[str, dict[int, float]]


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of the whole text: counts of words, characters in words, symbols, runs of symbols, capitals,
    repeated lines and words that lie in an eight-word window found at least twice in the text."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace(body, pattern, "")).cast("long")
    symbols = F.regexp_replace(body, r"[^#*$%&|<>]+", " ")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    frame = docs.select(
        *kept,
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
        (F.length(body) - left(WORD)).alias("word_chars"),
        F.length(F.translate(symbols, " ", "")).cast("long").alias("n_symbols"),
        F.size(F.filter(F.split(symbols, " "), lambda run: run != "")).cast("long").alias("n_symbol_runs"),
        left(r"[^A-Z]+").alias("n_capitals"),
        lines.alias("_lines"),
    )
    frame = frame.select(
        *kept,
        "word_chars",
        "n_symbols",
        "n_symbol_runs",
        "n_capitals",
        F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
    )
    rest = [*kept, *(F.col(m) for m in MEASURES if m != "n_repeat_words")]
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("_hashes", i, F.lit(WINDOW))),
    )
    none = F.array().cast("array<bigint>")
    frame = frame.select(*rest, F.when(F.size("_hashes") >= WINDOW, windows).otherwise(none).alias("_windows"))
    # Only texts with a repeated window go further: order the windows by content, keep the starts of equal neighbours.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    frame = frame.select(*rest, F.when(repeats, ordered).alias("_ordered"))
    neighbours = F.filter(
        F.zip_with(
            "_ordered",
            F.slice("_ordered", F.lit(2), F.size("_ordered")),
            lambda a, b: F.struct((a.h == b.h).alias("same"), a.i.alias("a"), b.i.alias("b")),
        ),
        lambda pair: F.coalesce(pair.same, F.lit(False)),
    )
    frame = frame.select(*rest, F.when(F.col("_ordered").isNotNull(), neighbours).alias("_same"))
    starts = F.sort_array(F.array_union(F.transform("_same", lambda p: p.a), F.transform("_same", lambda p: p.b)))
    frame = frame.select(*rest, F.when(F.col("_same").isNotNull(), starts).alias("_starts"))
    covered = F.aggregate(
        F.zip_with(
            "_starts",
            F.slice("_starts", F.lit(2), F.size("_starts")),
            lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))),
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return frame.select(
        *rest, F.when(F.col("_starts").isNotNull(), covered).otherwise(F.lit(0).cast("long")).alias("n_repeat_words")
    )


def base_failed() -> Column:
    """Too short, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)


def votes() -> dict[str, Column]:
    """Per rule -1 (bad), 1 (good) or 0 (abstains, also where the measure is undefined)."""
    out = {}
    for name, measure, bad, good in RULES:
        top, bottom = measure.split(" / ")
        value = F.try_divide(F.col(top), F.col(bottom))
        out[name] = F.when(value >= bad, -1).when(value <= good, 1).otherwise(0)
    return out


def fit_votes(measured: DataFrame, rounds: int = 50) -> VoteModel:
    """Estimate by expectation-maximisation how the rules vote on good and on bad documents."""
    rules = votes()
    counts = measured.groupBy(*(vote.alias(name) for name, vote in rules.items())).count().collect()
    patterns = [({name: row[name] for name in rules}, row["count"]) for row in counts]
    return estimate(patterns, list(rules), rounds)


def estimate(patterns: list[tuple[dict[str, int], int]], rules: list[str], rounds: int = 50) -> VoteModel:
    """Two-class model of vote patterns.

    It starts from "good unless a rule says bad".  What the rules are worth then
    follows from how they agree with each other.
    """
    total = sum(n for _, n in patterns)
    good = [0.02 if min(votes.values(), default=1) < 0 else 0.98 for votes, _ in patterns]
    prior, log_odds = 0.5, {rule: {-1: 0.0, 0: 0.0, 1: 0.0} for rule in rules}
    for _ in range(rounds if total else 0):
        n_good = sum(g * n for g, (_, n) in zip(good, patterns, strict=True))
        prior = (n_good + 1) / (total + 2)
        for rule in rules:
            for vote in (-1, 0, 1):
                of_good = sum(g * n for g, (v, n) in zip(good, patterns, strict=True) if v[rule] == vote)
                of_all = sum(n for v, n in patterns if v[rule] == vote)
                p_good = (of_good + 0.5) / (n_good + 1.5)
                p_bad = (of_all - of_good + 0.5) / (total - n_good + 1.5)
                odds = math.log(p_good / p_bad)
                # A rule may be weak, but a vote never counts against what it says.
                log_odds[rule][vote] = min(odds, 0.0) if vote < 0 else max(odds, 0.0) if vote > 0 else 0.0
        base = math.log(prior / (1 - prior))
        scores = [base + sum(log_odds[r][v] for r, v in votes.items()) for votes, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, score))) for score in scores]
    return VoteModel(prior, log_odds)


def judge(measured: DataFrame, model: VoteModel, threshold: float = 0.5) -> DataFrame:
    """Add ``quality`` (posterior probability of good), ``base_failed`` and ``kept``."""
    score = F.lit(math.log(model.prior / (1 - model.prior)))
    for name, vote in votes().items():
        odds = model.log_odds[name]
        score = score + F.when(vote == -1, odds[-1]).when(vote == 1, odds[1]).otherwise(odds[0])
    return (
        measured.withColumn("quality", 1 / (1 + F.exp(-score)))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    model = fit_votes(with_measures(docs.select("text")))
    judged = judge(with_measures(docs.select(F.struct("*").alias("doc"), F.col("text"))), model)
    # A plain filter would be moved below the measures, and work them out once for every place where it uses them.
    kept = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("doc"))).alias("doc"))
    return kept.where("doc is not null").select("doc.*")


def quality_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures, the posterior probability of good quality and whether it is kept."""
    measured = stage(with_measures(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "measures")
    return judge(measured, fit_votes(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
