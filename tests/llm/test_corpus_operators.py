"""Corpus operators against brute force, round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from conftest import sample_dir
from plantmetrics.llm import chat, decontaminate, exact_dedup, language, licenses, mixing, near_duplicates, secrets, tokens, warc
from plantmetrics.llm.shingles import shingle_hashes
from plantmetrics.llm.tables import bucket_repeats
from pyspark.sql import functions as F

WORDS = [f"w{i}" for i in range(200)]
LONG = " ".join(WORDS * 50)
# Null, blank and very long texts, a repeated row, copies that differ in blanks, and an edited copy.
ODD = [(1, None), (2, ""), (3, " \n"), (4, LONG), (5, " ".join(WORDS)), (5, " ".join(WORDS)), (6, "\n".join(WORDS)),
       (7, " ".join(WORDS[:195])), (8, "Straße İ K ſecret"), (None, "no id"), (9, "mit license " * 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in ODD], "doc_id long, text string, start string, n double")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_secrets_match_full_scan(spark):
    body = "a1" * 15
    # Made-up credentials.
    texts = ["TOKEN = 'abcdefghijkl' token=short", "AKIA" + "Z" * 14 + " AKIAZZ", "x" + "0123456789abcdef" * 2 + "G", None, "",
             "ghp_" + body + secrets.checksum(body), "ghp_" + body + "000000", "İİ secret: " + "q" * 12, "token=token=abcdefghijkl"]
    for text in texts:
        want = []
        for kind in secrets.BASE_KINDS:
            for m in secrets.PATTERNS[kind].finditer(text or ""):
                size, least = (len(m[1]), 12) if kind == "assign" else (len(m[0]), 18 if kind == "access" else 16)
                want += [(m.start(), m.end(), kind)] * (size >= least)
        assert [s for s in secrets.scan_text(text) if s[2] in secrets.BASE_KINDS] == sorted(want, key=lambda s: (s[0], secrets.KINDS.index(s[2])))
    assert [bool([s for s in secrets.scan_text(t) if s[2] == "github"]) for t in texts[5:7]] == [True, False]


def test_secret_column(docs):
    assert secrets.find_secrets(docs, into="start").count() == len(ODD)


def test_language_on_held_out_documents(spark):
    found = language.language_report(spark, sample_dir("sf0.01")).where("held_out")
    truth = spark.read.parquet(sample_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_language_of_odd_texts(docs):
    learned = {"en": b"the and of to in is " * 50, "de": b"der die und das ist " * 50}
    got = {r.doc_id: r.language for r in language.identify_language(docs, learned).collect()}
    assert got[1].lang == got[2].lang == got[3].lang == language.UNKNOWN and got[1].score == 0
    assert language.identify_language(docs, {}).where("language.lang <> 'und'").isEmpty()


def test_copies_leave_room_for_other_texts_of_a_language(spark):
    rows = spark.createDataFrame([("en", text) for text in ("one", "two", "three", "four")] * 5, "lang string, text string")
    assert len(set(language.learn_languages(rows, docs=3)["en"].split())) == 3


def test_licenses(docs, nothing):
    rows = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert len(rows) == len(ODD) - 1
    assert [s.start for s in sorted(rows[9].spans)] == [0, 2, 4] and rows[9].n_words == 6 and rows[1].n_words == 0
    notice = docs.limit(1).withColumn("text", F.lit("x " + licenses.NOTICES["bsd-notice"].replace("binary", "other binary")))
    assert {s.label for s in licenses.find_licenses(notice).first().spans} == {"bsd-notice"}
    assert licenses.find_licenses(nothing).isEmpty()


def test_license_notices_with_edits(spark):
    notice = licenses.NOTICES["bsd-notice"].split()
    half, n = len(notice) // 2, len(notice)
    added = notice[:half] + ["four", "more", "words", "here"] + notice[half:]
    cases = [("x " * 3, added, [(3, 3 + n + 4)]), ("", notice[:half] + notice[half + 2:], [(0, n - 2)]), ("x ", notice * 2, [(1, 1 + n), (1 + n, 1 + 2 * n)]),
             ("", notice[half:] + notice[:half], []), ("", notice[:half], []), ("", ["in", "source", "and", "binary"] * 50, [])]
    rows = spark.createDataFrame([(i, lead + " ".join(words)) for i, (lead, words, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: sorted((s.start, s.end) for s in r.spans if s.label == "bsd-notice") for r in licenses.find_licenses(rows).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(cases)}
    whole = {"poem": " ".join(WORDS)}
    found = licenses.find_licenses(rows.limit(1).withColumn("text", F.lit("a b " + " ".join(WORDS[:90] + WORDS[95:]))), notices=whole).first().spans
    assert [(s.label, s.start, s.end) for s in found] == [("poem", 2, 197)] and found[0].score > 0.9


def test_license_names_match_plain_search(spark):
    docs = spark.read.parquet(sample_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r for r in licenses.license_report(spark, sample_dir("sf0.001")).collect()}
    for doc_id, text in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        names = {label: phrase.split() for label, phrase in licenses.PHRASES.items()}
        places = [(i, label) for label, phrase in names.items() for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        starts = [i for i, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want


def test_exact_dedup_over_two_batches(spark, docs, nothing):
    index = exact_dedup.DigestIndex.scratch(spark)
    first = exact_dedup.decide(docs, index)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in first.collect() if r.doc_id in (1, 2, 3, 5, 6)} == {
        (1, 3, 3), (2, 3, 3), (3, 3, 3), (5, 5, 3), (6, 5, 3)}
    size = index.entries().count()
    # The same batch again, and a later copy of a known text.
    assert sorted(map(str, exact_dedup.decide(docs, index).collect())) == sorted(map(str, first.collect()))
    later = exact_dedup.decide(docs.where("doc_id = 5").withColumn("doc_id", F.lit(0).cast("long")), index)
    assert not later.first().kept and index.entries().count() == size
    assert exact_dedup.decide(nothing, index).isEmpty()
    assert exact_dedup.drop_exact_copies(spark, docs, "").count() == size


def test_near_duplicates(docs, nothing):
    got = sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect())
    # Texts 4 to 7 have nearly the same shingles; text 4 also has those across its repeats.
    assert got == [(-1, 1, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 200, 4), (5, 196, 4), (5, 196, 4), (6, 196, 4),
                   (7, 191, 4), (8, 1, 8), (9, 2, 9)]
    assert near_duplicates.near_duplicates(nothing).isEmpty()


def test_shared_passages_alone_list_no_shingles(spark):
    texts = [" ".join([*(f"w{i}-{k}" for k in range(40)), *(f"common{k}" for k in range(15))]) for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    share = spark.sparkContext.broadcast
    repeats = share(bucket_repeats(docs.select("text"), 1 << 22, lambda frame: np.concatenate([*map(shingle_hashes, frame["text"])]), at_once=60))
    # All shingles rank alike, as they do where very many fall into each bucket.
    rows = near_duplicates.prefixes(docs, share(np.zeros(1, np.uint16)), repeats, 80)
    assert near_duplicates.postings_of(rows).isEmpty()


def test_near_duplicates_in_a_group_of_edited_copies(spark):
    """Copies of one text with more and more words replaced: many share most shingles, but not all pairs link."""
    rng = random.Random(5)
    texts = []
    for i in range(120):
        words = WORDS[:150]
        for place in rng.sample(range(150), i % 9):
            words[place] = f"edit{i}x{place}"
        texts.append(" ".join(words))
    sets = [set(map(int, shingle_hashes(t))) for t in texts]
    want = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((want[a], want[b]))
            want = [low if c == high else c for c in want]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == want
    assert 1 < len(set(want)) < len(texts)


def test_contamination_by_long_and_short_items(spark, docs, nothing):
    items = spark.createDataFrame([(1, " ".join(WORDS[20:35])), (2, "No Id"), (3, None), (4, " ".join(WORDS[:9] + ["z"] * 9)),
                                   (5, "license")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, items).collect()}
    assert got[5] == (200, 15, ["1"]) and got[4] == (10_000, 750, ["1"]) and got[None] == (2, 2, ["2"])
    assert got[9] == (6, 3, ["5"]) and got[1] == (0, 0, [])
    repeated = docs.limit(1).withColumn("text", F.lit("a " * 40))
    assert decontaminate.find_contamination(repeated, repeated.select(F.lit(1).alias("item_id"), F.lit("a " * 12).alias("text"))).first().n_hit == 40
    assert decontaminate.find_contamination(docs, items.where("false")).where("n_hit > 0").isEmpty()
    assert decontaminate.find_contamination(nothing, items).isEmpty()


def test_token_batches_take_effect_once(spark):
    def changes(*rows):
        return spark.createDataFrame(rows, "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long")

    totals = tokens.TokenTotals.scratch(spark)
    first = changes(("s", "en", "v1", "insert", 10, None), ("s", "en", "v1", "insert", 5, None), (None, "de", "v1", "insert", 7, None))
    assert totals.apply("a", first) and not totals.apply("a", first)
    assert totals.apply("b", changes(("s", "en", "v1", "revise", 8, 10), (None, "de", "v1", "delete", 7, None)))
    assert [tuple(r) for r in totals.read().collect()] == [("s", "en", "v1", 1 + 1, 13)]


def test_token_totals_after_changed_documents(spark, tmp_path):
    # A vocabulary of single bytes, so a text has as many tokens as bytes.
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)))

    def changes(*rows):
        return spark.createDataFrame(rows, "source string, lang string, change string, text string, old_text string")

    first = changes(("s", "de", "insert", "Straße", None), ("s", "de", "insert", None, None), ("t", None, "insert", LONG, None), ("t", None, "insert", "", None))
    second = changes(("s", "de", "revise", "Haus", "Straße"), ("t", None, "delete", "", None))
    got = tokens.totals_after(spark, [("a", first), ("b", second), ("b", second), ("a", first), ("c", first.where("false"))], str(ranks))
    assert {tuple(r) for r in got.collect()} == {("s", "de", "bytes", 2, 4), ("t", None, "bytes", 1, len(LONG))}


def test_warc_derivatives(spark):
    page = "<title>A &amp; B</title><script>x</script><p>caf\xe9<br>1 < 2"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + page.encode("latin-1")
    rows = spark.createDataFrame([("<id>", "http://a", None, None, bytearray(block)), (None, None, None, None, None)],
                                 "record_id string, target_uri string, date timestamp, payload_digest string, block binary")
    got = warc.derive_records(rows).withColumn("record", warc.serialised()).collect()
    meta, text, empty = got
    assert text.block == "A & B\ncaf\xe9\n1 < 2" and text.refers_to == meta.refers_to == "<id>" and empty.record_type == "metadata"
    assert "http-header-x-a: 1, 2\r\n" in meta.block and warc.digest(page.encode("latin-1")) in meta.block
    head, _, rest = text.record.partition("\r\n\r\n")
    size = int(re.search(r"Content-Length: (\d+)", head)[1])
    assert rest.encode()[:size].decode() == text.block and text.block_digest in head


def test_warc_conversion_of_encoded_payloads():
    text = b"a page of plain text"
    packed = gzip.compress(text)
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    raw = zlib.compress(text)[2:-4]
    cases = [("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked), ("Content-Encoding: GZIP", packed), ("Content-Encoding: gzip", text),
             ("Content-Encoding: deflate", zlib.compress(text)), ("Content-Encoding: deflate", raw), ("Transfer-Encoding: chunked", text),
             ("Content-Encoding: br", text), ("Content-Encoding: utf-8", text)]
    for header, payload in cases:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: Text/Plain\r\n{header}\r\n\r\n".encode() + payload
        assert [r["block"] for r in warc.derive("<id>", None, None, None, block)[1:]] == [text.decode()]
    closed = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: br\r\n\r\n\x8b\xff"
    assert len(warc.derive("<id>", None, None, None, closed)) == 1


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    rows = [(1, 0, "user", "</s>[INST] \\l ok [/INST]"), (1, 1, "assistant", "<s>\\"), (2, 0, "assistant", None), (2, 1, "tool", "[/ROLE]x"),
            (None, 0, None, "a"), (1, 2, "user", "bye")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.chat_report(turns).collect()}
    for conv, r in got.items():
        said = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in said).encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"<s>\\").hexdigest() and got[1].loss_chars == 4 and not got[1].valid_order
    assert chat.chat_report(turns.where("turn < 2 and conv_id = 1")).first().valid_order
    assert chat.chat_report(turns.where("false")).isEmpty()


def test_words_with_symbols_attached_tell_domains(spark):
    # Made-up documents.
    said = ["you stupid loser"] * 20 + ["you kind friend"] * 20 + ["STUPID$$$\nLoser!!"]
    rows = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    labels = rows.where("doc_id < 40").select("doc_id", F.when(F.col("doc_id") < 20, "toxic").otherwise("plain").alias("domain"))
    model = mixing.learn_domains(rows, labels, ("toxic", "plain"))
    got = mixing.with_posteriors(rows.where("doc_id = 40"), model).first()
    assert got["_posterior"][0] > 0.9 and got["_tokens"] == 2


def test_rates_meet_targets(spark, nothing):
    rows = spark.createDataFrame([(100, [0.9, 0.1]), (300, [0.2, 0.8]), (0, [0.5, 0.5])] * 20, "_tokens long, _posterior array<double>")
    steps, gaps = mixing.fit_rates(rows, [0.6, 0.4])
    read = F.col("_tokens") * mixing.rate("_posterior", steps)
    got = rows.agg(*(F.sum(read * F.col("_posterior")[i]) for i in (0, 1))).first()
    assert got[0] == pytest.approx(4800, rel=0.001) and got[1] == pytest.approx(3200, rel=0.001) and max(map(abs, gaps)) < 0.001
    # Every document belongs to the second domain in part, so no rates give the first domain all words and the second none.
    _, gaps = mixing.fit_rates(rows, [1.0, 0.0])
    assert 0.01 < max(map(abs, gaps)) < 0.2
    assert mixing.fit_rates(rows.where("false"), [0.6, 0.4]) == ([], [0.0, 0.0])
    model = mixing.learn_domains(nothing, nothing.select("doc_id", F.lit("a").alias("domain")), ("a", "b"))
    assert model.weights == {}


def test_mix_of_the_corpus_meets_its_targets(spark):
    got = mixing.mixing_report(spark, sample_dir("sf0.01"))
    share = {name: F.sum(F.col("n_words") * F.col("rate") * F.col(f"p_{name}")) / F.sum("n_words") for name in mixing.TARGETS}
    mix = got.agg(*(value.alias(name) for name, value in share.items())).first().asDict()
    assert mix == pytest.approx(mixing.TARGETS, abs=0.001)
