"""Benchmark passages in a corpus, found by winnowed fingerprints.

Of every run of 6 consecutive 5-word hashes the least is kept, in documents and in
benchmark items alike.  A shared span of 10 words holds 6 such hashes, so both sides keep
the same one of them: no shared span of that length is missed.  A joined fingerprint
brings the 5 words before and after it from either side, which is as far as a window
around it can reach, and is extended over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.sql_words import plain_words, run_hash
from shelfwise.llm.storage import stored, without

WINDOW, GRAM = 10, 5  # words of a window, and of a fingerprint
SIDE = WINDOW - GRAM  # words of a window that can lie beside its fingerprint
KEPT_OF = SIDE + 1  # fingerprints of a window, of which the least is kept
BROADCAST_ROWS = 50_000  # about 10 MB of benchmark fingerprints; more are joined by shuffling


def hashed(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """The keys with `h`, the hashes of the text's words, and `g`, those of its runs of GRAM words."""
    words = rows.select(*keys, F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w)).alias("h"))
    return words.select("*", F.when(F.size("h") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("h") - GRAM), lambda i: run_hash("h", i, GRAM)))
        .otherwise(F.array().cast("array<bigint>")).alias("g"))


def winnowed() -> Column:
    """Positions in `g` that are the least of some window; the last one of equals."""
    def least(j: Column) -> Column:
        tagged = [F.get("g", j + k).bitwiseAND(F.lit(~7)).bitwiseOR(F.lit(KEPT_OF - 1 - k)) for k in range(KEPT_OF)]
        return j + (KEPT_OF - 1) - F.least(*tagged).bitwiseAND(F.lit(7)).cast("int")

    return F.when(F.size("g") > 0, F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("g") - KEPT_OF), least)))


def fingerprints(edge: int) -> Column:
    """(hash, at, length, near) of each kept fingerprint; `edge` stands for words beyond the text."""
    pad = F.array_repeat(F.lit(edge).cast("bigint"), SIDE)
    padded = F.concat(pad, F.col("h"), pad)
    # The one-entry transform binds the padded array once for all fingerprints of the text.
    return F.flatten(F.transform(F.array(padded), lambda p: F.transform(winnowed(), lambda i: F.struct(
        F.get("g", i).alias("hash"), i.alias("at"), F.lit(0).alias("length"),
        F.slice(p, i + 1, GRAM + 2 * SIDE).alias("near")))))


def whole_runs(length: int) -> Column:
    """The same for every run of `length` words, to meet items that are that short."""
    return F.when(F.size("h") >= length, F.transform(F.sequence(F.lit(0), F.size("h") - length), lambda i: F.struct(
        F.xxhash64(F.lit(length), run_hash("h", i, length)).alias("hash"), i.alias("at"), F.lit(length).alias("length"),
        F.array().cast("array<bigint>").alias("near"))))


def equal_words(places: range) -> Column:
    """How many words agree, one after another, between d.near and b.near over these places."""
    out = F.lit(len(places))
    for k, place in reversed(list(enumerate(places))):
        out = F.when(F.get("d.near", F.lit(place)) == F.get("b.near", F.lit(place)), out).otherwise(F.lit(k))
    return out


def benchmark_windows(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """Fingerprints of the items with the ids that have them, and the lengths of items shorter than a window."""
    items = hashed(benchmark.select("item_id", "text"), "item_id")
    short = sorted(r[0] for r in items.select(F.size("h").alias("n")).where(f"n between 1 and {WINDOW - 1}").distinct().collect())
    found = items.select("item_id", F.explode(fingerprints(1)).alias("f"))
    for n in short:
        found = found.union(items.where(F.size("h") == n).select("item_id", F.explode(whole_runs(n)).alias("f")))
    return found.groupBy("f.hash", "f.length", "f.near").agg(F.collect_set("item_id").alias("items")), short


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, `spans` of words inside benchmark windows, and the `items` they come from.

    A window is 10 consecutive words of an item, or a whole item of fewer.  Spans are
    (start, end), sorted, and may overlap.  Null and empty texts have no words and no spans; neither do
    items without words.  Rows equal in id and text give one row; null ids are kept; other columns are ignored.
    """
    windows, short = benchmark_windows(benchmark)
    few = windows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    parts = [fingerprints(0), *(whole_runs(n) for n in short)]
    lone = F.array(F.struct(F.xxhash64("doc_id", "text_hash").alias("hash"), F.lit(-1).alias("at"), F.lit(-1).alias("length"),
                            F.array().cast("array<bigint>").alias("near")))
    # One entry without a match keeps each document in the result, so texts are read once.
    seeds = (hashed(docs.select("doc_id", "text"), "doc_id", F.xxhash64("text").alias("text_hash"))
             .select("doc_id", "text_hash", F.size("h").alias("n_words"),
                     F.concat(lone, *(F.coalesce(p, F.array().cast(SEEDS)) for p in parts)).alias("f"))
             # Words are counted before, so that no exploded row carries the hashes along.  Every text has an entry; the outer form
             # keeps the optimizer from computing all of them a second time to test for one.
             .select("doc_id", "text_hash", "n_words", F.explode_outer("f").alias("f"))
             .select("doc_id", "text_hash", "n_words", "f.*"))
    found = seeds.alias("d").join((F.broadcast(windows) if few else windows).alias("b"), ["hash", "length"], "left")
    left, right = equal_words(range(SIDE - 1, -1, -1)), equal_words(range(SIDE + GRAM, GRAM + 2 * SIDE))
    long = F.col("length") == 0
    hits = (found.where("at < 0 or items is not null")
            .select("doc_id", "text_hash", "n_words", "at", "length", "items",
                    F.when(long, left).otherwise(0).alias("left"), F.when(long, right + GRAM).otherwise(F.col("length")).alias("right"))
            .where(f"at < 0 or length > 0 or left + right >= {WINDOW}"))
    span = F.when(F.col("at") >= 0, F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end")))
    return (hits.groupBy("doc_id", "text_hash", "n_words")
            .agg(F.array_sort(F.collect_set(span)).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set(F.when(F.col("at") >= 0, F.col("items"))))).alias("items")))


SEEDS = "array<struct<hash:bigint,at:int,length:int,near:array<bigint>>>"


def covered(spans: str) -> Column:
    """Words that sorted (start, end) spans cover together."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["upto"], s["end"]).alias("upto"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n")), lambda a: a["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window; rows with a null id stay."""
    hit = contaminated_words(docs, benchmark).where(F.size("spans") > 0).select("doc_id").distinct()
    return without(docs, stored(hit, "contaminated"), "doc_id")
