"""Tables written to the folder that all executors share, to cut lineage.

A lost executor then costs a reread, not a recomputation from the source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import shared_dir


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The URI of a new folder of its own below the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to the shared folder and read back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(rows: DataFrame, name: str) -> str:
    """`name`, with as many underscores added as it takes to differ from every column of `rows`."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sifted(rows: DataFrame, ids: DataFrame, key: str, bits: int = 24, flag: str = "_likely") -> DataFrame:
    """The rows with `flag`: false only if `key` is certainly not among `ids`.

    A bitmap of the ids' hashes is broadcast.  It has 2 ** bits bits whatever the data, so it
    stays small; when it fills up it only sifts less.
    """
    place = F.xxhash64(key).bitwiseAND(F.lit((1 << bits) - 1))
    word, bit = F.shiftright(place, 6), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    at, held = unused(rows, "_word"), unused(rows, "_bits")
    bitmap = ids.groupBy(word.alias(at)).agg(F.bit_or(bit).alias(held))
    return (rows.join(F.broadcast(bitmap), word == F.col(at), "left")
            .withColumn(flag, F.coalesce(F.col(held).bitwiseAND(bit) != 0, F.lit(False))).drop(at, held))


def chosen(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is among `ids`, shuffling few of the others."""
    flag = unused(rows, "_likely")
    return sifted(rows, ids, key, flag=flag).where(F.col(flag)).drop(flag).join(ids.select(key).distinct(), key, "left_semi")


def without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is null or not among `ids`, shuffling few of them.  `ids` should be stored."""
    flag = unused(rows, "_likely")
    found = sifted(rows, ids, key, flag=flag)
    return (found.where(~F.col(flag)).drop(flag)
            .union(found.where(F.col(flag)).drop(flag).join(ids.select(key), key, "left_anti").select(rows.columns)))
