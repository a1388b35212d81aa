"""License scan: word pairs joined to template positions, voting for the offset at which a template stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantmetrics.llm.text import over_runs, read_corpus, word_hashes

# Names that must stand word for word.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# Opening words of the licenses' notices, which may be reworded a little.
NOTICES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                     "except in compliance with the License. You may obtain a copy of the License at",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the Software), to deal in the Software without restriction",
}
# Offsets of a notice this close are one occurrence with words added or left out.  Each needs two pairs of its
# own to count, and all together this share of the notice's pairs, in order.
SLACK, MIN_VOTES, MIN_SHARE = 8, 2, 0.6


def template_pairs(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template: its hash, label, place, and the template's number of pairs."""
    rows = [(label, text, exact) for texts, exact in ((PHRASES, True), (notices, False)) for label, text in texts.items()]
    words = spark.createDataFrame(rows, "label string, text string, exact boolean").withColumn("words", word_hashes(F.col("text")))
    pairs = words.withColumn("pairs", over_runs("words", range(2), F.xxhash64))
    return pairs.select("label", "exact", F.size("pairs").alias("size"), F.posexplode_outer("pairs").alias("place", "pair"))


def places_in_order(hits: Column) -> Column:
    """Length of the longest chain of ascending template places in ``hits``, an array of (at, place) in text order."""

    def extend(ends: Column, hit: Column) -> Column:
        # ends[i] is the lowest place at which a chain of i + 1 hits can end.
        lower = F.filter(ends, lambda e: e < hit["place"])
        return F.concat(lower, F.array(hit["place"]), F.slice(ends, F.size(lower) + 2, F.size(ends)))

    return F.size(F.aggregate(hits, F.array().cast("array<int>"), extend))


def find_licenses(docs: DataFrame, min_share: float = MIN_SHARE, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License names and notices in each document (doc_id, text).

    Returns one row per input row: ``doc_id``, ``n_words`` and ``spans``, an array of (label, start,
    end, exact, score) with the words from ``start`` to before ``end`` and the share of the template's word pairs
    found there in order.  Names need all their pairs in place.  ``notices`` maps labels to texts, short notices
    or whole licenses; words may be added, left out or replaced.  Null and empty texts have no
    words; repeated rows repeat their result.
    """
    key = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes(F.col("text")).alias("words"))
    # One more entry per row, at -1, keeps documents without a hit and carries the number of words.
    mark = F.array(F.struct(F.size("words").cast("long").alias("pair"), F.lit(-1).alias("at")))
    pairs = F.transform(over_runs("words", range(2), F.xxhash64), lambda h, i: F.struct(h.alias("pair"), i.alias("at")))
    grams = rows.select(*key, F.explode_outer(F.concat(mark, pairs)).alias("g")).select(*key, "g.pair", "g.at")
    # The templates come from a dictionary in the caller's program, so their table is small at any input size.
    templates = F.broadcast(template_pairs(docs.sparkSession, notices))
    hits = (grams.join(templates, "pair", "left").where(F.col("label").isNotNull() | (F.col("at") < 0))
            .withColumn("label", F.when(F.col("at") >= 0, F.col("label"))).repartition(*key))

    diagonals = hits.groupBy(*key, "label", "exact", "size", (F.col("at") - F.coalesce("place", F.lit(0))).alias("start")).agg(
        F.collect_set("place").alias("places"),
        F.count_if(F.col("label").isNull()).cast("int").alias("rows"),
        F.max(F.when(F.col("label").isNull(), F.col("pair"))).alias("n_words"))
    voted = F.size("places") >= F.when(F.col("exact"), F.col("size")).otherwise(F.least(F.lit(MIN_VOTES), F.col("size")))
    diagonals = diagonals.where(F.col("label").isNull() | voted)

    # Neighbouring diagonals of a notice form one span, whose hits are then verified in text order.
    by_label = Window.partitionBy(*key, "label").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(by_label) > SLACK)
    diagonals = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("span", F.sum("apart").over(by_label))
    hit = F.transform("places", lambda p: F.struct((F.col("start") + p).alias("at"), (-p).alias("back"), p.alias("place")))
    spans = diagonals.groupBy(*key, "label", "exact", "size", "span").agg(
        F.sort_array(F.flatten(F.collect_list(hit))).alias("hits"), F.max("rows").alias("rows"), F.max("n_words").alias("n_words"))
    spans = spans.withColumn("score", F.when(F.col("exact"), 1.0).otherwise(places_in_order(F.col("hits")) / F.col("size")))
    first, last = F.get("hits", F.lit(0)), F.get("hits", F.size("hits") - 1)
    found = F.when(F.col("score") >= min_share, F.struct(
        "label", first["at"].alias("start"), (last["at"] + 2).alias("end"), "exact", "score"))
    out = spans.groupBy(*key).agg(F.max("n_words").alias("n_words"), F.max("rows").alias("rows"), F.collect_list(found).alias("spans"))
    return out.select("doc_id", "n_words", "spans", F.explode_outer(F.array_repeat(F.lit(0), F.col("rows"))).alias("_copy")).drop("_copy")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices per document: counts, places of the names, and labels."""
    found = find_licenses(read_corpus(spark, folder))
    names = found.withColumn("names", F.filter("spans", lambda s: s["exact"]))
    starts = F.transform("names", lambda s: s["start"].cast("long"))

    def labels(spans: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return names.select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels("names").alias("base_labels"), labels("spans").alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
