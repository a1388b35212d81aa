"""Language identification by compression with one zstandard dictionary per language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantmetrics.llm.text import as_rows, read_corpus

UNKNOWN = "und"
# The classifier learns from at most this many languages and whole documents of each, none longer than SAMPLE_CHARS.
SAMPLE_LANGUAGES, SAMPLE_DOCS, SAMPLE_CHARS = 200, 150, 20_000
# Texts are compressed in blocks, so that the dictionary stays within the window of each.
BLOCK = 1 << 14
# Smallest share by which the second best language must need more bytes than the best.
MIN_MARGIN = 0.002
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """Lower-case words of ``text`` without digits, marks and symbols; empty if no letter is among them."""
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    # Fractions and numbers in circles pass the pattern but are no letters.
    return words.encode("utf-8", "surrogatepass") if any(map(str.isalpha, words)) else b""


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Dictionary content per language from a bounded sample of labelled rows.

    The SAMPLE_LANGUAGES languages with most texts give at most ``docs`` whole texts each, chosen by
    hash among those of up to ``chars`` characters.  Rows without text or label are left out, and a
    repeated text counts once.
    """
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna().where(F.length("text") <= chars)
            .withColumn("hash", F.xxhash64("text")))
    # Four times as many texts as needed pass by their hash, so that no task ranks a whole language.
    sizes = (rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
             .orderBy(F.desc("texts"), "lang").limit(SAMPLE_LANGUAGES))
    part = F.pmod("hash", F.lit(1 << 20)) / (1 << 20)
    some = rows.select("lang", "hash").join(F.broadcast(sizes), "lang").where(part * F.col("texts") <= 4 * docs + 40)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    # Copies must not take up places; their hashes are much smaller to compare than the texts.
    chosen = some.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= docs)
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "text").distinct().collect()
    out: dict[str, bytes] = {}
    for row in sorted(sample):
        if content := letters(row["text"]):
            out[row["lang"]] = out.get(row["lang"], b"") + content + b" "
    return out


def classify(texts: pd.Series, compressors: dict[str, zstandard.ZstdCompressor]) -> pd.DataFrame:
    langs, scores = [], []
    for text in texts:
        content = letters(text)
        if not content or not compressors:
            langs.append(UNKNOWN)
            scores.append(0.0)
            continue
        blocks = [content[i:i + BLOCK] for i in range(0, len(content), BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
        langs.append(sizes[0][1])
        scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
    return pd.DataFrame({"lang": langs, "score": scores})


def identify_language(docs: DataFrame, learned: dict[str, bytes], text: str = "text",
                      into: str = "language", level: int = 3) -> DataFrame:
    """``docs`` with a struct ``into``: the language whose dictionary compresses ``text`` best, and a score.

    The score is the share of bytes saved against the second best language (1
    if only one was learned); equal sizes go to the first language by name.
    A text without letters, a null text, or a text met with nothing learned is
    ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for lang, content in learned.items():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            compressors[lang] = zstandard.ZstdCompressor(
                dict_data=words, write_content_size=False, write_dict_id=False, write_checksum=False)
        for texts in batches:
            yield classify(texts, compressors)

    return docs.withColumn(into, predict(F.col(text)))


def is_rejected(language: Column, min_margin: float = MIN_MARGIN) -> Column:
    """True where no language was found or the two best are too close to tell."""
    return (language["lang"] == UNKNOWN) | (language["score"] < min_margin)


def held_out(doc_id: Column) -> Column:
    """One document in three, by the checksum of its id; the classifier never learns from these."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_from_corpus(docs: DataFrame) -> dict[str, bytes]:
    """Dictionaries from the labelled documents that are not held out."""
    return learn_languages(docs.where(~held_out(F.col("doc_id"))))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with its score and whether the margin is too narrow."""
    docs = read_corpus(spark, folder)
    found = identify_language(docs.select("doc_id", "text"), learn_from_corpus(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), "language.score",
                        is_rejected(F.col("language")).alias("rejected"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; the others are removed.

    Null texts and texts without letters go, repeated rows stay or go together, and extra columns of
    any name are carried along.
    """
    rows = as_rows(docs).withColumn("text", F.col("row.text"))
    found = identify_language(rows, learn_from_corpus(docs))
    return found.where(~is_rejected(F.col("language"))).select("row.*")
