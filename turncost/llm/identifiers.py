"""Personal identifiers, and the words that give them away.

Identifiers are found by patterns. How strongly a word reveals one is estimated from the
documents of the whole corpus that have both: the pointwise mutual information of word and
identifier, as a share of the identifier's own information content. As most identifiers are
too rare for an estimate of their own, each kind of identifier also has one. Words beyond
the disclosure threshold are masked wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch
from turncost.llm.words import let

# A match can only begin at the first character of a run or where the last match ended;
# saying so, and giving nothing back within runs, keeps the search linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
IP_PARTS = rf"^{_PART}(?:\.{_PART}){{3}}$"

TERM = r"\p{L}{3,}+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """True if a number's check digit is right: every second digit from the end counts double."""
    doubled = F.array(*(F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _is_card(match: Column) -> Column:
    return let(_digits(match), lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(False))


KINDS = (
    ("email", EMAIL, "@", lambda m: F.lit(True)),
    ("ip", IP, ".", lambda m: m.rlike(IP_PARTS)),
    ("card", CARD, "", _is_card),
    ("phone", PHONE, "+", lambda m: F.length(_digits(m)).between(8, 15)),
)


def matches(text: Column, pattern: str, wanted=lambda value: F.lit(True)) -> Column:
    """The wanted matches of a pattern as (start, end, value), in code points, end exclusive.

    What lies between the matches comes from splitting at the same pattern; adding up the
    lengths gives the places.
    """
    def placed(t: Column) -> Column:
        step = F.transform(F.arrays_zip(t["gaps"].alias("gap"), t["found"].alias("value")), lambda x: F.struct(
            F.length(x["gap"]).alias("gap"), x["value"].alias("value")))
        none = F.array().cast("array<struct<start:int,end:int,value:string>>")
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(F.filter(step, lambda x: x["value"].isNotNull()), start, lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.when(wanted(x["value"]), F.array_append(acc["spans"], F.struct(
                (acc["at"] + x["gap"]).alias("start"),
                (acc["at"] + x["gap"] + F.length(x["value"])).alias("end"), x["value"].alias("value")))
            ).otherwise(acc["spans"]).alias("spans")),
            lambda acc: acc["spans"])

    return let(F.struct(F.split(text, pattern, -1).alias("gaps"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")), placed)


def identifiers(text: Column) -> Column:
    """The identifiers of a text as (kind, start, end, value), by kind as listed, then start."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def of(kind: str, pattern: str, needs: str, holds) -> Column:
        found = F.transform(F.filter(matches(text, pattern), lambda m: holds(m["value"])), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
        return F.when(F.contains(text, F.lit(needs)), found).otherwise(empty) if needs else F.when(
            text.rlike("[0-9](?:[ -]?[0-9]){15}"), found).otherwise(empty)

    return F.concat(*(of(*kind) for kind in KINDS))


def _terms(text: Column) -> Column:
    """The different words of a text that may reveal an identifier, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _entities(spans: Column) -> Column:
    """What the words of a text may reveal: its identifiers as kind:value, and their kinds."""
    values = F.transform(spans, lambda s: F.concat(s["kind"], F.lit(":"), F.lower(s["value"])))
    return F.array_distinct(F.concat(values, F.transform(spans, lambda s: s["kind"])))


def masked(text: Column, spans: Column) -> Column:
    """A text with each span generalised to its kind in angle brackets; overlapping spans become one."""
    def joined(s: Column) -> Column:
        # A span counts from the furthest end so far, so what it shares with earlier ones isn't repeated.
        ends = F.aggregate(s, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), lambda acc, x: F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when(x["start"] < acc["at"], acc["text"]).otherwise(F.concat(
                acc["text"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit("<"), x["kind"],
                F.lit(">"))).alias("text")), lambda acc: F.concat(
                    acc["text"], F.substring(text, acc["at"] + 1, F.length(text) - acc["at"])))
        return F.when(F.size(s) == 0, text).otherwise(ends)

    return let(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), joined)


def _revealing(rows: DataFrame, found: DataFrame, scratch: Scratch, disclosure: float, least_texts: int,
               chance: float) -> DataFrame:
    """The words (term) that reveal an identifier or a kind of identifier."""
    corpus = float(found.count() or 1)
    # What p(entity | word) must reach, by the number of documents that have the entity.
    needed = lambda held: F.pow(held / F.lit(corpus), F.lit(1 - disclosure))
    uses = rows.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    beside = scratch.save(found.filter("text IS NOT NULL").groupBy("copy").agg(
        F.count(F.lit(1)).alias("n"), F.first("base").alias("base"), F.first("text").alias("text")).select(
            "copy", "n", _entities(F.col("base")).alias("entities"), _terms(F.col("text")).alias("terms")), "beside")
    terms = beside.select("copy", "n", F.explode("terms").alias("term"))
    # No entity is rarer than least_texts, so words below what that one needs can't reveal any.
    likely = scratch.save(
        terms.groupBy("term").agg(F.sum("n").alias("near"), F.count(F.lit(1)).alias("texts"))
        .filter(F.col("texts") >= least_texts).join(uses, "term")
        .filter(F.col("near") >= F.col("uses") * needed(F.lit(least_texts))).select("term", "uses"), "likely")
    entities = beside.select("copy", "n", F.explode("entities").alias("entity"))
    held = scratch.save(entities.groupBy("entity").agg(F.sum("n").alias("held"), F.count(F.lit(1)).alias("texts")).filter(
        (F.col("texts") >= least_texts) & (F.col("held") < corpus)).select("entity", "held"), "held")
    pairs = terms.join(likely, "term").join(entities.drop("n").join(held, "entity"), "copy").filter(
        F.col("held") >= F.col("uses") * needed(F.col("held"))).groupBy("entity", "term", "held", "uses").agg(
            F.sum("n").alias("together"), F.count(F.lit(1)).alias("texts"))
    by_chance = ~F.contains("entity", F.lit(":")) & (F.pow(F.col("held") / F.lit(corpus), F.col("texts")) > chance)
    return scratch.save(pairs.filter(
        (F.col("texts") >= least_texts) & (F.col("together") >= F.col("uses") * needed(F.col("held"))) & ~by_chance)
        .select("term").distinct(), "revealing")


def disclosures(docs: DataFrame, disclosure: float = 0.95, least_texts: int = 3, chance: float = 0.01) -> DataFrame:
    """doc_id, copy (a hash of the text) and the arrays ``base`` and ``terms`` of every document.

    ``base`` has the identifiers, ``terms`` the words that reveal some identifier, each as (kind,
    start, end, value). A word reveals an identifier if log p(identifier | word) - log p(identifier)
    reaches ``disclosure`` of -log p(identifier), that is, if nearly all documents that use the
    word have that identifier, and if at least ``least_texts`` different texts have both. The same
    holds for a kind of identifier, unless so many documents have the kind that a word would be
    found only in them with a probability above ``chance``. A revealing word is reported wherever
    it stands outside an identifier, also in documents that have none.
    Null texts count as empty. Rows repeated with one doc_id and text get the same result.
    """
    scratch = Scratch(docs.sparkSession, "identifiers")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = scratch.save(rows.select("doc_id", F.xxhash64("text").alias("copy"), let(
        identifiers(F.col("text")), lambda b: F.struct(b.alias("base"), F.when(F.size(b) > 0, F.col("text")).alias("text"))
    ).alias("f")).select("doc_id", "copy", "f.*"), "found")
    revealing = _revealing(rows, found, scratch, disclosure, least_texts, chance)
    rows = rows.withColumn("copy", F.xxhash64("text"))
    having = scratch.save(rows.select("doc_id", "copy", F.explode(_terms(F.col("text"))).alias("term"))
                          .join(revealing, "term").groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("same"))
                          .agg(F.collect_set("term").alias("revealing")), "having")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("same"))
    placed = scratch.save(rows.join(having, same).dropDuplicates(["id", "same"]).select("id", "same", F.transform(
        matches(F.col("text"), TERM, lambda v: F.array_contains("revealing", F.lower(v))), lambda m: F.struct(
            F.lit("term").alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            F.lower(m["value"]).alias("value"))).alias("places")), "placed")
    outside = F.filter("places", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.drop("text").join(placed, same, "left").select(
        "doc_id", "copy", "base", F.coalesce(outside, F.array().cast(placed.schema["places"].dataType)).alias("terms"))


def sanitised(docs: DataFrame, **options) -> DataFrame:
    """The documents with identifiers and revealing words generalised to their kind; other columns stay."""
    found = disclosures(docs, **options).filter("size(base) > 0 OR size(terms) > 0").dropDuplicates(["doc_id", "copy"])
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("same"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("same") == F.col("copy")), "left")
    text = F.when(F.col("base").isNull(), F.col("row.text")).otherwise(
        masked(F.col("row.text"), F.concat("base", "terms")))
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
