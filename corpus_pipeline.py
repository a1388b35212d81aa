"""The corpus pipeline: from raw documents to a de-duplicated, decontaminated and weighted corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantmetrics.llm.decontaminate import drop_contaminated
from plantmetrics.llm.exact_dedup import drop_exact_copies
from plantmetrics.llm.language import keep_known_languages
from plantmetrics.llm.mixing import add_mixing_rates
from plantmetrics.llm.near_duplicates import drop_near_duplicates
from plantmetrics.llm.text import read_corpus, stored

# Each stage takes (spark, docs, folder).  All but the last return the columns of documents.
STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", add_mixing_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is stored and read by the next."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
