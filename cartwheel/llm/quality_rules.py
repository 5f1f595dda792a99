"""Quality rules as weak supervision.

Each rule looks at one measure of a text and votes for good text, votes against
it, or abstains.  No single rule decides.  Expectation-maximisation estimates from
the votes of all documents how often each rule votes either way on good and on
bad text; a document's votes then give the probability that its text is good.

The measures are SQL expressions over the whole text, computed once and written
to the checkpoint folder.  Estimation needs only how many documents share each
combination of votes: at most 3 ** len(RULES) rows, whatever the corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.expressions import BLANKS, blank_words, let, word_runs
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import read_table

# measure: (good up to, bad from); between the two the rule abstains.
RULES = {
    "symbols_per_word": (0.02, 0.15),
    "marks_per_word": (0.02, 0.20),
    "upper_share": (0.10, 0.40),
    "non_letter_share": (0.07, 0.11),
    "repeated_share": (0.10, 0.30),
    "duplicate_line_share": (0.05, 0.30),
    "commonest_word_share": (0.12, 0.25),
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _removed(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = word_runs(words, 3, F.xxhash64)
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(s: Column) -> Column:
        again = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return let(let(placed, places), covered)


def _commonest(words: Column) -> Column:
    """How often the most frequent word occurs."""
    def longest_run(s: Column) -> Column:
        last = F.transform(s, lambda x, i: F.when(F.get(s, i + 1) == x, F.lit(-1)).otherwise(i))
        ends = F.filter(last, lambda i: i >= 0)
        return let(ends, lambda e: F.array_max(F.transform(e, lambda x, i: x - F.coalesce(F.get(e, i - 1), F.lit(-1)))))
    return F.coalesce(let(F.sort_array(F.transform(words, lambda w: F.xxhash64(w))), longest_run), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """Adds the measures of ``text`` to ``doc_id``; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    found = let(blank_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
        _commonest(w).cast("long").alias("n_commonest")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "doc_id", found.alias("found"), line_counts.alias("lines"),
        F.length(_removed(text, BLANKS)).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^!?]+", "")).cast("long").alias("n_marks"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_upper"),
        F.length(F.regexp_replace(text, "[^!-@\\[-`{-~]+", "")).cast("long").alias("n_non_letters"),
    ).select("doc_id", "found.*", "lines.*", "word_chars", "n_symbols", "n_marks", "n_upper", "n_non_letters")


def votes(measures: DataFrame) -> DataFrame:
    """Adds ``votes``: 1 for good, -1 against, 0 abstains, in the order of ``RULES``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    values = {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "upper_share": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
        "non_letter_share": F.col("n_non_letters") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "commonest_word_share": F.when(F.col("n_words") >= MIN_WORDS, F.col("n_commonest") / words),
    }
    return measures.withColumn("votes", F.array(*(
        F.when(values[name] <= good, 1).when(values[name] >= bad, -1).otherwise(0)
        for name, (good, bad) in RULES.items())))


def estimate(patterns: list[tuple[list[int], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of good text, and each rule's change of them by its vote.

    ``patterns``: combinations of votes with their numbers of documents.  A rule
    knows one kind of bad text only.  So the start takes a vote against as strong
    evidence and a vote for as weak evidence, which also fixes the class called good.
    """
    total = sum(n for _, n in patterns)
    prior = 0.0
    weights = [{1: math.log(1.1), 0: 0.0, -1: -math.log(20)} for _ in RULES]
    for _ in range(rounds if total else 0):
        before = prior
        good = [n / (1 + math.exp(-max(-500.0, min(500.0, _log_odds(prior, weights, v))))) for v, n in patterns]
        all_good = sum(good)
        prior = math.log((all_good + 1) / (total - all_good + 1))
        for r, weight in enumerate(weights):
            for vote in weight:
                g = sum(p for p, (v, _) in zip(good, patterns) if v[r] == vote)
                n = sum(n for v, n in patterns if v[r] == vote)
                weight[vote] = math.log((g + 1) / (all_good + 3)) - math.log((n - g + 1) / (total - all_good + 3))
        if abs(prior - before) < 1e-9:
            break
    return prior, weights


def _log_odds(prior: float, weights: list[dict[int, float]], vote: list[int]) -> float:
    return prior + sum(w[v] for w, v in zip(weights, vote))


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document's measures, its votes and ``quality``, the probability of good text.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Every row gives one
    row, repeated and null ids included.  An empty text has zero measures.
    """
    checkpoint_root(spark)
    voted = votes(measure(docs)).checkpoint()
    patterns = [(r["votes"], r["count"]) for r in voted.groupBy("votes").count().collect()]
    prior, weights = estimate(patterns)
    odds = F.lit(prior)
    for r, weight in enumerate(weights):
        vote = F.get("votes", F.lit(r))
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep: plain limits on length and repetition, then the rules' verdict."""
    judged = judge(spark, read_table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", "votes")
