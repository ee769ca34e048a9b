"""Quality rules: a table of thresholds compiled into one projection.

Every feature is a column expression of built-in functions and every rule an interval
that a feature must lie in, so a pass over the documents needs no user function and no
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turncost.llm.words import WORD, let, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were which will with you "
    "aber als am auch auf aus bei das dass dem den der des die ein eine einer es für hat ich im ist mit nach nicht "
    "noch sich sie sind so um und von war werden wie wird zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et être il ils la le les leur mais ne nous on ou par pas plus pour "
    "que qui sa se ses son sont sur un une vous "
    "al como con del e el ella esta este ha la las lo los más muy no o para pero por se ser si sin sobre su sus un "
    "una uno y ya").split()


@dataclass(frozen=True)
class Rule:
    """A feature and the interval it must lie in; None leaves a side open."""

    feature: str
    least: float | None = None
    most: float | None = None


# Ordinary prose in the four languages has 15 to 45 % stop words, 4 to 7 characters a word,
# next to no symbols and few repeated lines.
RULES = (
    Rule("mean_word_chars", 2.5, 12),
    Rule("symbols_per_word", most=0.1),
    Rule("marks_per_word", most=0.5),
    Rule("stop_word_ratio", least=0.06),
    Rule("dup_line_ratio", most=0.3),
)
# Texts count as having this many lines at least, so that one repeated line in a short text is no fault.
LEAST_LINES = 4


def _repeated_window_words(found: Column, width: int = 3) -> Column:
    """Words that stand in a window of ``width`` words found at least twice in the array."""

    def covered(hashed: Column) -> Column:
        at = F.array_sort(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(at, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull()))
        # A repeated window adds the words up to the next repeated window, ``width`` at most.
        return let(F.array_sort(again), lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(width)), F.lit(width))),
            F.lit(0), lambda total, n: total + n))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))))

    return let(windows(found), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _count(text: Column, others: str) -> Column:
    """Characters of a text that the pattern ``others`` doesn't take."""
    return F.length(F.regexp_replace(text, others, ""))


def features(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and what the rules look at."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col("doc_id"), F.struct(
        text.alias("text"), words(text).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)).alias("lines")).alias("t"))
    counted = found.select("doc_id", let(F.col("t"), lambda t: F.struct(
        F.size(t["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
        _count(t["text"], f"[^{SYMBOLS}]+").cast("long").alias("n_symbols"),
        _count(t["text"], r"[^!?{}~^=_\\]+").cast("long").alias("n_marks"),
        F.size(t["lines"]).cast("long").alias("n_lines"),
        (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(t["words"], lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?"))).isin(STOP_WORDS))).cast("long")
        .alias("n_stop_words"),
        _repeated_window_words(t["words"]).cast("long").alias("n_repeat_words"))).alias("n")).select("doc_id", "n.*")
    per_word = F.greatest("n_words", F.lit(1))
    return counted.withColumns({
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "marks_per_word": F.col("n_marks") / per_word,
        "stop_word_ratio": F.col("n_stop_words") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(LEAST_LINES)),
    })


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules as one boolean expression over the features."""
    checks = F.lit(True)
    for rule in rules:
        value = F.col(rule.feature)
        if rule.least is not None:
            checks = checks & (value >= rule.least)
        if rule.most is not None:
            checks = checks & (value <= rule.most)
    return checks


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 50,
           most_repeated: float = 0.5) -> DataFrame:
    """Features and verdict of every document.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of them
    in repeated three-word windows. ``kept``: not base_failed, and within every rule.
    Null and empty texts have no words and fail. Repeated rows are judged alike.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return features(docs).withColumn("base_failed", failed).withColumn("kept", ~failed & passes(rules))


def kept(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with all their columns."""
    rows = docs.select(F.struct("*").alias("doc_id"), F.col("text"))
    return judged(rows, **options).filter("kept").select("doc_id.*")
