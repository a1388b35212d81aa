"""Pipeline stages with odd rows and extra columns, a reopened digest index, and pages of unclosed tags."""

from __future__ import annotations

import time

import pytest
from plantmetrics.llm import decontaminate, exact_dedup, language, mixing, near_duplicates, warc
from pyspark.sql import functions as F

EN = "the cat and the dog of the house went to the sea in the morning and came back at night "
DE = "der hund und die katze aus dem haus gingen am morgen an das meer und kamen in der nacht "
# Names that the stages use for columns of their own.
CLASHING = ("_id", "_hash", "_language", "_words", "_tokens", "_posterior", "_total", "row", "id", "digest", "text_hash", "component_id")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # Made-up texts: two languages, copies, an edited copy, a benchmark passage, and rows without text or id.
    texts = [EN + f"one {i} two {i}" for i in range(8)] + [DE + f"eins {i} zwei {i}" for i in range(8)]
    texts += [EN * 3 + "end", EN * 3 + " end", EN * 3 + "fin", "½ ² ①", None, "", "a b c d e f g h i j k the and of"]
    rows = [(i, t, "de" if t and t.startswith("der") else "en", "s") for i, t in enumerate(texts)] + [(None, EN + "no id", "en", "s")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string")
    docs.select("*", *(F.lit(name).alias(name) for name in CLASHING)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q", "x a b c d e f g h i j k")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("stage, gone", [
    (language.keep_known_languages, {19, 20, 21}), (exact_dedup.drop_exact_copies, {16, 21}), (near_duplicates.drop_near_duplicates, None),
    (decontaminate.drop_contaminated, {22}), (mixing.add_mixing_rates, set())])
def test_stage_carries_extra_columns(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert [c for c in kept.columns if c != "rate"] == docs.columns
    rows = kept.collect()
    assert all(r[name] == name for r in rows for name in CLASHING)
    assert None in {r["doc_id"] for r in rows}
    if gone is not None:
        assert set(range(23)) - {r["doc_id"] for r in rows} == gone
    else:
        assert len({r["doc_id"] for r in rows} & {16, 17, 18}) == 1
    empty = stage(spark, docs.where("false"), folder)
    assert empty.isEmpty() and empty.columns == kept.columns


def test_text_without_letters_has_no_language():
    assert language.letters("½ ² ① 12") == b"" and language.letters("½ a") != b""


@pytest.mark.parametrize("partitions", ["3", "13"])
def test_reopened_index_knows_its_texts(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    first = exact_dedup.DigestIndex.scratch(spark)
    assert exact_dedup.decide(docs, first).where("kept").count() == 200
    # Another session knows the index by its path alone.
    spark.sql(f"DROP TABLE {first.table}")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = exact_dedup.DigestIndex(spark, first.path)
        later = docs.withColumn("doc_id", F.col("doc_id") + 1000)
        assert exact_dedup.decide(later, again).where("kept").isEmpty() and again.entries().count() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("tag", ["<script>", "<!--", "<a ", "<style>x"])
def test_page_of_unclosed_tags_takes_no_time(tag):
    start = time.perf_counter()
    warc.html_to_text("<p>seen</p>" + tag * (1_000_000 // len(tag)))
    assert time.perf_counter() - start < 3


def test_hidden_parts_are_removed():
    page = "a<!-- x -->b<SCRIPT src=x>1 < 2</script >c<style>d</style><script>e"
    assert warc.html_to_text(page) == "a b c e"
