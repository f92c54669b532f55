"""License statements found by an exact containment join with templates.

A text's words are cut into overlapping blocks, long enough for each template.  Tokens are ordered by their frequency in
the corpus, rarest first.  A block that holds enough of a template must hold one of the
template's first tokens (prefix filter), must have enough tokens (length filter), and
enough of both must follow the shared token (position filter); what passes is counted exactly.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.sql_words import plain_words
from shelfwise.llm.storage import stored

STRIDE = 16  # least number of words from one block to the next


class Template(NamedTuple):
    """A statement's label and words; `phrase` asks for its words one after another."""

    label: str
    text: str
    phrase: bool = False

    @property
    def stride(self) -> int:
        """Words from one block to the next: STRIDE, doubled until the template fits.

        Blocks are twice as long, so the words of a statement always share one.
        """
        return STRIDE << max(0, (len(self.text.split()) - 1) // STRIDE).bit_length()


TEMPLATES = [
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
    Template("mit", "released under the mit license"),
    Template("apache-2.0", "licensed under the apache license version 2"),
    Template("bsd", "redistribution and use in source and binary forms"),
    Template("mpl", "subject to the terms of the mozilla public license"),
    Template("gpl-notice", "licensed under the gnu general public license version"),
    Template("cc-notice", "licensed under a creative commons attribution license"),
    # The grants and conditions of common licenses, as their texts state them.
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                    "documentation files the software to deal in the software without restriction including without limitation "
                    "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                    "granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
                    "the following conditions are met redistributions of source code must retain the above copyright notice this "
                    "list of conditions and the following disclaimer"),
    Template("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is "
                           "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                           "general public license as published by the free software foundation"),
]

#: Words too common to tell licenses apart; they are left out of templates that are not phrases.
COMMON = set("a all an and any are as at be by can for from has have in is it not of on or so that the this to under was "
             "with without you your".split())


def tokens(template: Template) -> list[str]:
    found = re.findall(r"[a-z0-9]+", template.text)
    return found if template.phrase else sorted(set(found) - COMMON)


def template_index(spark: SparkSession, templates: list[Template], order: dict[str, int], percent: int) -> DataFrame:
    """A row for each prefix token of each template, with the token's place in the common order."""
    rows = []
    for t in templates:
        own = sorted(set(tokens(t)), key=lambda w: (order.get(w, 0), w))
        need = len(own) if t.phrase else math.ceil(percent * len(own) / 100)
        rows += [(t.label, t.phrase, t.stride, tokens(t), own, need, w, i) for i, w in enumerate(own[:len(own) - need + 1])]
    return F.broadcast(spark.createDataFrame(  # as many rows as the templates have words, at most
        rows, "label string, phrase boolean, stride int, words array<string>, own array<string>, need int, token string, i int"))


def starts(held: str, words: str) -> Column:
    """Places in `held`, (at, word) pairs, from which `words` follow one another."""
    def follows(h: Column) -> Column:
        return F.forall(F.transform(words, lambda w, k: F.struct((h["at"] + k).alias("at"), w.alias("word"))),
                        lambda p: F.array_contains(held, p))

    return F.transform(F.filter(held, follows), lambda h: h["at"])


def license_statements(docs: DataFrame, templates: list[Template] = TEMPLATES, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_words, and `found`, an array of (label, phrase, at, share).

    `at` is the place of a phrase's first word, or the first word of a block that holds at least
    `percent` of another template's tokens, as `share` says.  Null and empty texts have no words.
    Texts of any length are searched whole.  Rows equal in id and text give one row; null ids are kept; other
    columns are ignored.
    """
    spark = docs.sparkSession
    known = sorted({w for t in templates for w in tokens(t)})  # as many as the templates have, not the corpus
    held = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda s: s["word"].isin(known))
    texts = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("words"))
                   .select("doc_id", "text_hash", F.size("words").alias("n_words"), held.alias("held")), "license-words")
    counted = texts.select(F.explode("held.word").alias("word")).groupBy("word").count().collect()  # `known` rows at most
    order = {r.word: i for i, r in enumerate(sorted(counted, key=lambda r: (r["count"], r.word)))}
    rank = F.create_map(*(F.lit(x) for w in known for x in (w, order.get(w, 0))))

    index = template_index(spark, templates, order, percent)
    first = [r.token for r in index.select("token").distinct().collect()]
    # A text without any template's first tokens has no statement, and is never cut into blocks.
    words = (texts.where(F.exists("held", lambda h: h["word"].isin(first)))
             .select("doc_id", "text_hash", F.explode("held").alias("h")))
    strides = sorted({t.stride for t in templates})
    around = [F.struct(F.lit(n).alias("stride"), (F.floor(F.col("h.at") / n) - k).alias("number")) for n in strides for k in (0, 1)]
    blocks = (words.select("doc_id", "text_hash", "h", F.explode(F.array(*around)).alias("block"))
              .groupBy("doc_id", "text_hash", "block").agg(F.collect_set("h").alias("held"))
              .select("*", F.array_sort(F.array_distinct(F.transform("held.word", lambda w: F.struct(
                  F.try_element_at(rank, w).alias("rank"), w.alias("word"))))).alias("own"))
              .select("doc_id", "text_hash", "block.stride", "held", F.col("own.word").alias("tokens")))
    rows = (blocks.select("*", F.posexplode("tokens").alias("j", "token"))
            .join(index, ["token", "stride"])
            .where(F.size("tokens") >= F.col("need"))
            .where(F.least(F.size("own") - F.col("i"), F.size("tokens") - F.col("j")) >= F.col("need")))
    share = F.size(F.array_intersect("tokens", "own"))
    places = F.when(F.col("phrase"), starts("held", "words")).otherwise(F.array(F.array_min("held.at")))
    statement = F.struct("label", "phrase", "at", (F.col("common") / F.size("own")).alias("share"))
    found = (rows.withColumn("common", share).where("common >= need")
             .select("doc_id", "text_hash", "label", "phrase", "own", "common", F.explode(places).alias("at"))
             .groupBy("doc_id", "text_hash").agg(F.collect_set(statement).alias("found")))
    return (texts.select("doc_id", "text_hash", "n_words").distinct().alias("t")
            .join(found.alias("f"), F.col("t.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("t.text_hash") == F.col("f.text_hash")), "left")
            .select("t.doc_id", "n_words", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found")))
