"""Quality rules against plain counts of each text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from conftest import sample_dir
from plantmetrics.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))


def test_counts_match_plain_python():
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", "é", "1", "#", "<", " ", "\n", "\t", "\r", "\x1c", " "], k=rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "", "\n\n", "a b c d e a b c d e", "x " * 20_000]
    assert [tuple(quality.measure(t)[:5]) for t in texts] == [plain_counts(t) for t in texts]


@pytest.fixture(scope="module")
def site(spark):
    rng = random.Random(4)

    def own(n):
        return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))

    # Made up: every page of a host opens with a menu whose number and spacing change.
    rows = [(i, f"Home  Menu Log in {i}\n{own(40)}", "site", "x") for i in range(60)]
    rows += [(100, "home menu log in 7", "site", "x"), (101, "home menu log in 7 of this site and " * 3 + "\nx", "site", "x")]
    rows += [(200 + i, f"Home Menu Log in 1\n{own(9)}", "other", "x") for i in range(5)]
    # One text stored many times is no boilerplate.
    rows += [(300 + i, "the same long text stands here again and again, as it was sent often", "copies", "x") for i in range(40)]
    rows += [(400, None, None, "x"), (401, own(30), None, "x"), (401, rows[0][1], None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, common string")


def test_lines_common_at_one_host_are_removed(site):
    texts = {r["doc_id"]: r["text"] for r in quality.remove_common_lines(site).where("doc_id < 300").collect()}
    before = {r["doc_id"]: r["text"] for r in site.where("doc_id < 300").collect()}
    for doc_id, text in before.items():
        lines = text.split("\n")
        want = [line for line in lines if not (doc_id <= 100 and line.lower().startswith("home"))]
        assert texts[doc_id] == "\n".join(want)
    assert quality.remove_common_lines(site).columns == site.columns


def test_depleted_documents_are_dropped(site):
    found = [r.asDict() for r in quality.judge(site).collect()]
    assert len(found) == site.count()
    dropped = {r["doc_id"] for r in found if not r["kept"]}
    # 100 holds the menu alone, 101 repeats itself, 400 has no text.
    assert dropped == {100, 101, 400}
    assert quality.judge(site.where("false")).count() == 0


def test_report_matches_plain_counts(spark):
    folder = sample_dir("odd")
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = quality.quality_report(spark, folder).collect()
    assert len(rows) == len(docs)
    for row in rows:
        n, *rest = plain_counts(docs[row["doc_id"]])
        assert [row[name] for name in quality.COUNTS] == [n, *rest]
        assert row["base_failed"] == (n < 10 or 100 * rest[3] > 20 * n) and row["kept"] <= (not row["base_failed"])
