"""Repeated passages: later occurrences of three lines in a row.

A line ends at a line break, at the end of a sentence, or within one where a word's last
letter and the next word's first are of certain kinds. These places depend on the words
beside them alone, so a passage is cut into the same lines wherever it stands, also from
the middle of a sentence to the middle of another. Every three consecutive lines are hashed;
hashes found more than once in the corpus mark passages, of which the first occurrence stays.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch
from turncost.llm.words import let

# Ends of sentences, and the letters between which a line ends: about once in eight words.
ENDS, OTHER_ENDS = r".!?\n", "\u3002\uFF01\uFF1F\u0964"
LAST, NEXT = "[dnrst\u0432\u043C\u0442\u0439\u044F]", "[a-e\u0430-\u0434]"
WINDOW = 3


def line_pattern(ends: str) -> str:
    """What finds lines: together its matches are the whole text, with the ends of lines and the white space after them."""
    within = rf"(?:[^{ends}\x20]*+\x20(?:(?!{NEXT})|(?<!{LAST}\x20)))*+[^{ends}\x20]*+"
    return rf"{within}(?:[{ends}]++[\x20\x09-\x0D]*+|\x20)|[^{ends}]++"


def lines(text: Column) -> Column:
    """A text's lines, which joined give the text again."""
    text = F.coalesce(text, F.lit(""))
    found = lambda ends: F.regexp_extract_all(text, F.lit(line_pattern(ends)), F.lit(0))
    # Classes with characters beyond ASCII take ten times as long, so only texts that have such ends pay for them.
    return F.when(reduce(or_, (text.contains(end) for end in OTHER_ENDS)), found(ENDS + OTHER_ENDS)).otherwise(found(ENDS))


def windows(text: Column, least_chars: int) -> Column:
    """A hash for every three lines in a row, white space at their ends aside; null if they are shorter."""
    trimmed = F.transform(lines(text), lambda x: F.trim(x, F.lit(" \t\n\r")))
    return let(trimmed, lambda t: F.transform(
        F.slice(t, 1, F.greatest(F.size(t) - (WINDOW - 1), F.lit(0))), lambda x, i: F.when(
            F.length(x) + F.length(F.get(t, i + 1)) + F.length(F.get(t, i + 2)) >= least_chars,
            F.xxhash64(x, F.get(t, i + 1), F.get(t, i + 2)))))


def without(found: Column, starts: Column) -> Column:
    """The lines that no window beginning at the sorted ``starts`` covers, joined."""
    between = F.transform(starts, lambda p, i: let(
        F.coalesce(F.get(starts, i - 1) + WINDOW, F.lit(0)),
        lambda free: F.array_join(F.slice(found, free + 1, F.greatest(p - free, F.lit(0))), "")))
    last = F.element_at(starts, -1) + WINDOW
    return F.concat(F.array_join(between, ""),
                    F.array_join(F.slice(found, last + 1, F.greatest(F.size(found) - last, F.lit(0))), ""))


def without_repeats(docs: DataFrame, least_chars: int = 40, count: str | None = None) -> DataFrame:
    """The documents without later occurrences of repeated passages.

    ``count`` names a new column for how many lines went; an old one of that name is an error.

    Occurrences count in order of doc_id (null first) and place in the text. All columns stay;
    ``n_chars``, if there, follows the text where lines went. Texts of fewer than three lines
    and passages shorter than ``least_chars`` are left alone; null texts stay null. Rows
    repeated with one doc_id and text are one document: they lose the same lines.
    """
    if count in docs.columns:
        raise ValueError(f"the documents already have a column {count}")
    # All joins are sort-merge joins: what they meet grows with the corpus, so a broadcast that
    # suits a small one says nothing about the next.
    scratch = Scratch(docs.sparkSession, "passages")
    hashed = scratch.save(docs.select("doc_id", F.hash("text").alias("copy"),
                                      windows(F.col("text"), least_chars).alias("windows")), "windows")
    placed = hashed.select("doc_id", "copy", F.posexplode("windows").alias("place", "window")).filter(
        "window IS NOT NULL")
    often = scratch.save(placed.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window"),
                         "often")
    again = scratch.save(placed.join(often.hint("merge"), "window", "left_semi"), "again")
    scratch.forget(hashed)
    first = scratch.save(again.groupBy("window").agg(
        F.min(F.struct("doc_id", "copy", "place")).alias("first")), "first")
    later = again.join(first.hint("merge"), "window").filter(~F.struct("doc_id", "copy", "place").eqNullSafe(F.col("first")))
    covered = scratch.save(later.groupBy("doc_id", "copy").agg(
        F.array_sort(F.collect_set("place")).alias("starts")), "covered")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.hash("text").alias("same"))
    joined = rows.join(covered.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("same") == F.col("copy")), "left")
    cut = let(F.struct(lines(F.col("row.text")).alias("found"), F.col("starts").alias("starts")), lambda x: F.struct(
        let(x["found"], lambda found: let(x["starts"], lambda starts: without(found, starts))).alias("text"),
        F.aggregate(F.transform(x["starts"], lambda p, i: F.least(
            F.coalesce(p - F.get(x["starts"], i - 1), F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n).alias("lines")))
    result = joined.select("row", F.when(F.col("starts").isNotNull(), cut).alias("cut"))
    row = F.col("row").withField("text", F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(F.col("cut.text")))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("cut").isNull(), F.col("row.n_chars")).otherwise(
            F.length("cut.text").cast(docs.schema["n_chars"].dataType)))
    if count is not None:
        row = row.withField(count, F.coalesce("cut.lines", F.lit(0)).cast("long"))
    return result.select(row.alias("row")).select("row.*")
