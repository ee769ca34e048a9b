"""The text operators against plain Python versions, on rows built here and on the small tables."""

import base64
import hashlib
import io
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from turncost.llm import (byte_bpe, components, curve_shards, digest_index, identifiers, jobs, mixing, near_copies,
                          quality, url_filter, warc)
from turncost.llm.storage import Scratch

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"
PROSE = ("The river runs past the old mill and into the valley. Nobody had seen the water so high before that spring. "
         "They moved the boats to the upper field and waited. By noon the bridge was gone. ")
# All addresses and numbers are made up for the test.
ODD_TEXTS = [
    None, "", " \t\n", "word", "two words", PROSE, PROSE, PROSE * 40,
    "a b c a b c a b c " * 9, "The\nThe\nThe\n\n" + PROSE, "é ß 漢字 😀 " * 20,
    "Mail 😀 ann.b+c@mail.example.com, or bob@x.example or @no.example; a@b.c+d@e.f",
    "10.0.0.1 and 999.1.1.1 and 1.2.3.4.5.6.7.8 and 001.002.003.255",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 41111111111111111111111 and +1 (555) 010-9999, +12, +1  -  2",
    "x" * 30_000 + "@" + "9" * 30_000, "don't  stop <|endoftext|>\r\n now '",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with null and repeated columns, and two columns named like results."""
    rows = [(i, t, "en", [None, "b", "a", "é"][i % 4], len(t or ""), "x", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("false")


def test_quality_counts_equal_plain_python(docs, none):
    for row in quality.judged(docs).collect():
        expected = plain.quality(ODD_TEXTS[row["doc_id"]])
        assert {k: row[k] for k in expected} == expected
        assert not (row["kept"] and row["base_failed"])
    assert quality.judged(none).count() == 0
    story = PROSE + "They had lost some hay and a gate, but all of the animals were safe, and so was the house on the hill."
    more = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(99).cast("long"), "text": F.lit(story)}))
    assert [r["text"] for r in quality.kept(more).filter("doc_id = 99").collect()] == [story]
    assert quality.kept(more).columns == docs.columns
    short = [f"{story}\n{PROSE}\n{PROSE}", "\n".join([story] * 3)]  # Three lines, of which one or two repeat.
    ratios = quality.judged(docs.sparkSession.createDataFrame(list(enumerate(short)), "doc_id long, text string"))
    assert {r["doc_id"]: r["dup_line_ratio"] for r in ratios.collect()} == {0: 0.25, 1: 0.5}


def test_identifiers_equal_plain_python(docs, none):
    for row in identifiers.disclosures(docs).select("doc_id", identifiers.listed(F.col("base")).alias("s")).collect():
        assert row["s"] == plain.listed(plain.identifiers(ODD_TEXTS[row["doc_id"]])), row["doc_id"]
    assert identifiers.disclosures(none).count() == 0


def test_words_used_only_beside_an_identifier_are_masked_with_it(spark):
    beside = [(i, f"Call number {'abcdefgh'[i]} reaches Quillon at q@made-up.example today") for i in range(6)]
    apart = [(100 + i, "Call the number that reaches everybody today, or call later today") for i in range(40)]
    texts = {r["doc_id"]: r["text"] for r in identifiers.sanitised(
        spark.createDataFrame(beside + apart, "doc_id long, text string")).collect()}
    assert texts[0] == "Call number a reaches <term> at <email> today"
    assert all(texts[i] == t for i, t in apart)


def test_words_far_from_identifiers_used_once_are_masked_everywhere(spark):
    # Made-up addresses, each in one document, and a made-up name that goes with them.
    far = "and so on " * 20
    rows = [(i, f"Quillon wrote {far}{i} from a{i}@made-up.example") for i in range(30)]
    rows += [(99, "Nobody asked QUILLON and so on")] + [(100 + i, f"Nobody wrote {far}{i} from here") for i in range(200)]
    texts = {r["doc_id"]: r["text"] for r in identifiers.sanitised(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[7] == f"<term> wrote {far}7 from <email>"
    assert texts[99] == "Nobody asked <term> and so on"
    assert all(texts[i] == t for i, t in rows if i >= 100)


def test_mix_meets_targets_exactly(docs, none):
    rows = mixing.mix(docs).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len((ODD_TEXTS[r["doc_id"]] or "").encode().split()) and r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    targets = plain.mix_targets(sizes)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    assert all(abs(r["target"] - targets[r["source"]]) < 1e-6 for r in rows)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].encode().split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix(none).count() == 0


def test_tokens_equal_the_reference_library_and_decode(spark, docs, none):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        raw = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.ByteBpe(spark, path)
    coded = docs.select("doc_id", coder.encode(F.col("text")).alias("ids"))
    for row in coded.select("*", coder.decode(F.col("ids")).alias("bytes")).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert row["ids"] == known.encode_ordinary(text) and bytes(row["bytes"]) == text.encode()
    assert none.select(coder.encode(F.col("text"))).count() == 0
    own, draw = byte_bpe.Coder(raw), random.Random(5)
    parts = ["a", " ", "the", " the", "-", "\n", "\t", "é", "漢", "😀", "'s", "1", " ", "."]
    texts = [None, *("".join(draw.choices(draw.sample(parts, 4), k=draw.randrange(40))) for _ in range(3000))]
    ids = own.encode(pa.array(texts))
    assert ids.to_pylist() == [known.encode_ordinary(text or "") for text in texts]
    for text, row, places in zip(texts, ids.to_pylist(), own.offsets(ids).to_pylist(), strict=True):
        assert len(row) == len(places) and all(text[p["start"]:p["end"]] for p in places)
        assert not row or (places[0]["start"], places[-1]["end"]) == (0, len(text))
    split = "漢😀".encode()
    assert "".join(byte_bpe.text_of([split[:2], split[2:5], split[5:]])) == "漢😀"


def test_newest_of_equal_texts_stays_and_reloading_adds_nothing(spark, docs, none):
    groups = {}
    for i, t in enumerate(ODD_TEXTS):
        groups.setdefault(t or "", []).append(i)
    for r in digest_index.copies(docs).collect():
        group = groups[ODD_TEXTS[r["doc_id"]] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
    assert digest_index.copies(none).count() == 0
    path = Scratch(spark, "test").path("index")
    index = digest_index.DigestIndex(spark, path, buckets=4)
    for _ in range(2):
        index.add(digest_index.digests(docs))
        assert index.rows().count() == len(groups)
    index.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("digest_index")]
    again = digest_index.DigestIndex(spark, path, buckets=7)
    again.add(digest_index.digests(docs))
    assert again.rows().count() == len(groups)
    again.close()


def test_archives_round_trip_and_report_damage(spark):
    # Made-up pages, two of them equal and two without html.
    pages = [(3, "http://a.example/ü b", "<p>one</p>"), (1, None, "<p>one</p>"), (2, "x", None), (-7, "y", ""),
             (None, "z", "<p>two</p>"), *((100 + i, "u", f"<p>{i} {PROSE}</p>" * 20) for i in range(200))]
    rows = {r["page_id"]: r for r in warc.archived(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id]["payload_bytes"], rows[page_id]["payload_digest"]) == (
            len(payload), plain.payload_digest(payload))
    assert (rows[3]["record_type"], rows[3]["refers_to"]) == ("revisit", 1)
    assert (rows[2]["refers_to"], rows[-7]["record_type"]) == (-7, "response")
    file = io.BytesIO()
    warc.write_frames(file, iter([warc.record(1, "u", b"made up", None, "2026-01-01T00:00:00Z")]))
    assert [warc.parsed(r)["payload"] for r in warc.read_frames(io.BytesIO(file.getvalue()))] == [b"made up"]
    with pytest.raises(ValueError):
        list(warc.read_frames(io.BytesIO(file.getvalue()[:-3])))
    with pytest.raises(ValueError):
        warc.parsed(warc.record(1, "u", b"made up", None, "d").replace(b"made", b"mode"))


def _linked(texts, width, percent=80):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if v in (a, b) else v for k, v in root.items()}
    return sets, root


def test_near_copies_equal_all_pairs(spark, docs, none):
    draw, texts = random.Random(3), dict(enumerate(ODD_TEXTS))
    base = [f"w{i}" for i in range(120)]
    for i in range(100, 220):  # Copies with zero to six changed words: chains of links within one large bucket.
        words = list(base)
        for _ in range(draw.randrange(7)):
            words[draw.randrange(120)] = f"v{draw.randrange(9)}"
        texts[i] = " ".join(words)
    sets, root = _linked(texts, 4)
    rows = near_copies.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=4)
    for r in rows.collect():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (
            len(sets[r["doc_id"]]), root[r["doc_id"]], r["doc_id"] == root[r["doc_id"]])
    assert near_copies.without_near_copies(docs).columns == docs.columns
    assert near_copies.near_copies(none).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    rows = components.components(chain.repartition(4), Scratch(spark, "test")).collect()
    assert len(rows) == 399 and {r["component"] for r in rows} == {0}


def test_urls_are_cut_ruled_and_judged(spark):
    # Made-up URLs; the models should tell readable paths from digit strings.
    draw = random.Random(1)
    good = [f"http://{draw.choice('abc')}.good.test/news/{draw.choice(['city', 'sport', 'music'])}/story" for _ in range(300)]
    bad = [f"http://{draw.choice('abc')}.bad.test/{draw.randrange(10**12)}" for _ in range(300)]
    odd = [None, "", "no scheme", "HTTP://A.ORG?x#y", "http://x.test/news/music/story", "ftp://x.test/88213377120"]
    pages = [(i, u) for i, u in enumerate(odd + good + bad)]
    rules = (url_filter.UrlRule(True, "good.test", "/"), url_filter.UrlRule(False, "bad.test", "/"))
    rows = {r["page_id"]: r for r in url_filter.judged_urls(
        spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert all((rows[i]["host"], rows[i]["path"]) == plain.host_and_path(u) for i, u in pages)
    assert (rows[4]["verdict"], rows[5]["verdict"], rows[4]["rule"]) == ("allow", "block", None)
    assert rows[6]["rule"] == "good.test/" and rows[6 + len(good)]["verdict"] == "block"


def test_url_models_count_every_context_exactly(spark):
    # 90,000 different contexts that only accepted URLs have, and one that only rejected ones have.
    grams = spark.range(90_000).select(
        F.encode(F.concat(F.lpad(F.col("id").cast("string"), 5, "0"), F.lit("a")), "UTF-8").alias("gram"),
        F.lit(1000).alias("accepted"), F.lit(0).alias("rejected"))
    other = spark.range(1).select(F.encode(F.lit("vwxyza"), "UTF-8").alias("gram"), F.lit(0).alias("accepted"),
                                  F.lit(1000).alias("rejected"))
    ratios = {bytes(r["gram"]): r["ratio"] for r in url_filter.likelihood_ratios(grams.unionByName(other)).collect()}
    assert len(ratios) == 90_001 and ratios[b"vwxyza"] < 0 < min(r for g, r in ratios.items() if g != b"vwxyza")


def test_urls_are_judged_by_their_query_too_and_without_a_scheme(spark):
    # Made-up URLs that differ in their query only.
    draw = random.Random(2)
    query = lambda good: f"?topic={draw.choice(['city', 'sport', 'music'])}" if good else f"?{draw.randrange(10**12)}"
    known = [f"http://{'good' if i % 2 else 'evil'}.test/page{query(i % 2)}" for i in range(600)]
    odd = ["http://x.test/page?topic=music", "http://x.test/page?88213377120", "page?topic=music", "page?88213377120"]
    rules = (url_filter.UrlRule(True, "good.test", "/"), url_filter.UrlRule(False, "evil.test", "/"))
    rows = {r["page_id"]: r["verdict"] for r in url_filter.judged_urls(
        spark.createDataFrame(list(enumerate(odd + known)), "page_id long, url string"), rules).collect()}
    assert [rows[i] for i in range(4)] == ["allow", "block", "allow", "block"]


def test_hilbert_curve_visits_neighbours_and_shards_are_even(spark, docs, none):
    grid = spark.range(512).selectExpr("id % 8 x", "id div 8 % 8 y", "id div 64 z")
    places = grid.select("*", curve_shards.hilbert_index([F.col(c) for c in "xyz"], bits=3).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in places] == list(range(512))
    assert all(sum(abs(a[c] - b[c]) for c in "xyz") == 1 for a, b in zip(places, places[1:]))
    shards = {}
    for r in curve_shards.sharded(docs, shards=5).collect():
        text = ODD_TEXTS[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 16, plain.crc(text))
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(shards) == list(range(5)) and {len(s) for s in shards.values()} == {3, 4}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert curve_shards.sharded(none).count() == 0


def test_jobs_on_a_table_with_nulls_and_repeats(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in jobs.read(spark, odd, "documents").collect()}
    rows = jobs.personal_identifiers(spark, odd).collect()
    assert all(r["base_sha256"] == hashlib.sha256(
        plain.listed(plain.identifiers(texts[r["doc_id"]])).encode()).hexdigest() for r in rows)
    assert len(rows) == len(texts)
