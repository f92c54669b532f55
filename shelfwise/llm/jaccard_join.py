"""Size-aware join of documents whose word-shingle sets are similar.

Equal sets are first folded into one class.  A document can only be linked if enough
of its tokens stand in other documents too; the rest is set aside by a test on a few
tokens each.  For those left, tokens are ordered by exact document frequency, rarest
first, and a linked pair must share tokens near the front of both.  Small sets enumerate
fixed-size subsets of these tokens, large sets scan the inverted lists of single tokens;
the size where one becomes cheaper than the other is computed from the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.llm.components import components
from shelfwise.llm.storage import chosen, stored, without


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, and each text's first (one more entry).

    A text of fewer than `width` words has the whole sequence as its one shingle.
    """
    data, offsets = W.buffer_of(texts)
    words = W.spans(data, offsets, W.NOT_SPACE)
    hashes = W.span_hashes(data, words.start, words.end)
    inside = W.within(words, width)
    found, text = W.gram_hashes(hashes, width)[inside], words.text[:len(inside)][inside]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        whole = [W.gram_hashes(hashes[words.first[i]:words.first[i + 1]], int(count[i]))[0] + W.U(count[i]) for i in short]
        found, text = np.append(found, np.array(whole, np.uint64)), np.append(text, short)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(len(texts) + 1))


def spare(n: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    """Tokens of a set of n that a linked partner may lack: n - ceil(n * percent / 100)."""
    if isinstance(n, Column):
        return F.floor(n * (100 - percent) / 100).cast("int")
    return n * (100 - percent) // 100


def list_array(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size `n`, two hashes of the whole set, and its first tokens in hash order.

    Of the first spare + k tokens in any common order, linked documents share at least k.
    Here k is a third of that length, and at least 1.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.chunks(batches):
            tokens, first = shingle_sets(part.column("text"), width)
            n = np.diff(first)
            sums = [W.per_text(W.mix(tokens ^ W.U(salt)).view(np.int64), first) for salt in (1, 2)]
            take = np.where(n > 1, np.minimum(n, spare(n, percent) + needed(n, percent)), 0)
            place = np.arange(len(tokens)) - np.repeat(first[:-1], n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), *(pa.array(s) for s in sums),
                 list_array(tokens[place < np.repeat(take, n)], np.concatenate([[0], np.cumsum(take)]))],
                names=["doc_id", "n", "h1", "h2", "head"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n bigint, h1 bigint, h2 bigint, head array<bigint>")


def needed(n: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    if isinstance(n, Column):
        return F.floor(spare(n, percent) / 2).cast("int") + 1
    return spare(n, percent) // 2 + 1


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.chunks(batches):
            tokens, first = shingle_sets(part.column("text"), width)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), list_array(tokens, first)], names=["doc", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc {key}, tokens array<bigint>")


def repeated(postings: DataFrame) -> DataFrame:
    """Tokens that stand in two documents or more, with their document frequency."""
    return postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")


def ordered_tokens(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """For documents that can have a link: `doc`, `n`, and their repeated tokens, rarest first."""
    linkable = F.col("n") * (100 - percent) >= percent  # a set with one token more would be similar enough
    heads = described.where(linkable).select("doc_id", "n", F.explode("head").alias("token"))
    shared = (heads.join(repeated(heads), "token", "left_semi")
              .groupBy("doc_id", "n").agg(F.count("*").alias("k"))
              .where(F.col("k") >= needed(F.col("n"), percent)).select("doc_id"))
    sets = full_sets(chosen(docs.select("doc_id", "text"), stored(shared, "shared"), "doc_id"), width)
    postings = sets.select("doc", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    return (postings.join(repeated(postings), "token")
            .groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("tokens"))
            .select("doc", "n", F.col("tokens.token").alias("tokens")))


def signed(sets: DataFrame) -> DataFrame:
    """The sets with `own`, their number of tokens that no other set has, and the parities of the others by hash."""
    def parity(part: int) -> Column:
        bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("bigint"), x.bitwiseAND(F.lit(63)).cast("int"))
        own = F.filter("tokens", lambda x: F.shiftrightunsigned(x, 6).bitwiseAND(F.lit(3)) == part)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda held, x: held.bitwiseXOR(bit(x)))

    bits = [parity(part) for part in range(4)]
    return sets.select("*", (F.col("n") - F.size("tokens")).alias("own"), F.array(*bits).alias("parity"))


def keys_of(sets: DataFrame, percent: int, paired: bool) -> DataFrame:
    """Join keys of sets: their single tokens, or all pairs of tokens, near the front of the common order.

    `at` is the place of the key's last token, less one for a pair.  Tokens that no other set
    has come first in the order; they take up places but give no keys.
    """
    same = ["doc", "n", "own", "parity"]
    front = sets.select(*same, F.slice("tokens", 1, F.greatest(
        F.lit(0), spare(F.col("n"), percent) + 1 + int(paired) - F.col("own"))).alias("front"))
    token = front.select(*same, "front", F.posexplode("front").alias("i", "token"))
    at = (F.col("own") + F.col("i") - int(paired)).alias("at")
    if not paired:
        return token.select(*same, at, F.col("token").alias("key"))
    return token.where("i > 0").select(*same, at, F.explode(F.transform(
        F.slice("front", F.lit(1), F.col("i")), lambda x: F.xxhash64(x, "token"))).alias("key"))


def boundary(single: DataFrame, paired: DataFrame) -> int:
    """The size up to which sets are joined by pairs of tokens, by cost: entries made and list entries read.

    Both tables hold the keys of sets small enough to enumerate; one row for each size reaches the driver.
    """
    def cost(keys: DataFrame) -> dict[int, int]:
        lists = keys.groupBy("key").agg(F.count("*").alias("length"))
        return dict(keys.join(lists, "key").groupBy("n").agg(F.sum(F.col("length") + 1)).collect())

    saved, best, limit = 0, 0, 0
    by_token, by_pair = cost(single), cost(paired)
    for n in sorted(by_token):
        saved += by_token[n] - by_pair.get(n, 0)
        if saved > best:
            best, limit = saved, n
    return limit


def close(a: str, b: str, percent: int) -> Column:
    """Whether two keyed sets can still be similar enough.

    Tokens left from the shared one on bound their overlap; tokens of their own and differing
    parities bound their difference.
    """
    of = lambda x, name: F.col(f"{x}.{name}")
    both = of(a, "n") + of(b, "n")
    left = F.least(of(a, "n") - of(a, "at"), of(b, "n") - of(b, "at"))
    apart = of(a, "own") + of(b, "own") + sum(
        (F.bit_count(of(a, "parity")[i].bitwiseXOR(of(b, "parity")[i])) for i in range(4)), F.lit(0))
    return (left * (100 + percent) >= both * percent) & (apart * (100 + percent) <= both * (100 - percent))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets have the required similarity."""
    of = lambda side: sets.select(F.col("doc").alias(side), F.col("n").alias(f"n_{side}"), F.col("tokens").alias(f"t_{side}"))
    common = F.size(F.array_intersect("t_a", "t_b"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def join_keys(sets: DataFrame, percent: int, largest_light: int) -> DataFrame:
    """All keys of all sets: pairs of tokens for light sets, single tokens for every set."""
    small = sets.where(F.col("n") <= largest_light)
    limit = boundary(keys_of(small, percent, False), keys_of(small, percent, True))
    single = keys_of(sets, percent, False).withColumn("light", F.col("n") <= limit).withColumn("paired", F.lit(False))
    if not limit:
        return single
    pairs = keys_of(sets.where(F.col("n") <= limit), percent, True)
    return single.union(pairs.withColumn("light", F.lit(True)).withColumn("paired", F.lit(True)))


def meets(percent: int) -> Column:
    """Whether rows x and y of a key make a candidate: light sets meet each other by pairs of tokens only."""
    return ((F.col("x.paired") == F.col("y.paired")) & (F.col("x.paired") | ~(F.col("x.light") & F.col("y.light")))
            & close("x", "y", percent))


def star_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """Each set of a key with the key's most central set: the one with the fewest rarer tokens."""
    row = ["at", "doc", "n", "own", "parity", "light", "paired"]
    centre = keys.groupBy("key").agg(F.min(F.struct(*row)).alias("c")).select("key", "c.*")
    return (keys.alias("x").join(centre.alias("y"), "key").where(F.col("x.doc") != F.col("y.doc")).where(meets(percent))
            .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct())


def cross_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a key and are not in one component yet.

    At least one of such a pair is outside the key's least component, so only these rows
    are held against the whole list: a list within one component costs nothing.
    """
    main = keys.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main <> last")
    rest = keys.join(main, "key").where("component <> main").drop("main", "last")
    return (rest.alias("x").join(keys.alias("y"), "key")
            .where(F.col("x.component") != F.col("y.component")).where(meets(percent))
            .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct())


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85, largest_light: int = 40) -> DataFrame:
    """Per document: `doc_id`, `n_shingles` and `component_id`, the least doc_id that links lead to.

    Documents link when 100 * intersection >= percent * union of their sets of `width`-word
    shingles.  Large groups of near copies first link to a central member; only documents that
    are still apart are compared with each other, so no link between components is lost and
    no group is expanded into all its pairs.  Sets of more than `largest_light` tokens are never
    enumerated by pairs.

    Null, empty and blank texts have no shingle and link with nothing.  Repeated rows are equal
    sets.  A row with a null id gets its set's component and is none itself.  Other columns are ignored.
    """
    same_set = ["n", "h1", "h2"]
    measured = describe(docs, width, percent)
    described = stored(measured.drop("head"), "described")
    classes = stored(measured.where("n > 0").groupBy(*same_set)
                     .agg(F.min("doc_id").alias("doc_id"), F.first("head").alias("head")), "classes")
    sets = stored(signed(ordered_tokens(docs, classes.where("doc_id is not null"), width, percent)), "sets")
    keys = stored(join_keys(sets, percent, largest_light), "keys")
    links = stored(verified(star_pairs(keys, percent), sets, percent), "star-links")
    grouped = (keys.join(components(links).withColumnRenamed("node", "doc"), "doc", "left")
               .withColumn("component", F.coalesce("component", "doc")))
    links = links.union(verified(cross_pairs(grouped, percent), sets, percent))
    least = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("found"))
    named = classes.select(*same_set, "doc_id").join(least, "doc_id", "left").select(
        *same_set, F.coalesce("found", "doc_id").alias("component_id"))
    return (described.select("doc_id", *same_set).join(named, same_set, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component, the row with the least doc_id stays.

    Rows with a null id, and documents without a word, stay.  Of rows that repeat an id, all stay or go.
    """
    component = similar_documents(docs, width, percent)
    return without(docs, stored(component.where("doc_id <> component_id").select("doc_id").distinct(), "copies"), "doc_id")
