"""Stable shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone; there is no
ring or table to keep.  With one shard more, a row either stays where it is
or moves to the new shard, so only the necessary share of rows moves.
(J. Lamping, E. Veach: A Fast, Minimal Memory, Consistent Hash Algorithm.)
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import tagged, with_places

STEP = 2862933555777941757  # the multiplier of the published generator


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, for all keys at once."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    going = np.arange(len(state))
    while len(going):
        shard[going] = jump[going]
        state[going] = state[going] * np.uint64(STEP) + np.uint64(1)
        draw = ((state[going] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[going] = ((shard[going] + 1) * (2.0**31 / draw)).astype(np.int64)
        going = going[jump[going] < shards]
    return shard


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 8) -> DataFrame:
    """Each row's key, text size and checksum, shard, place in the shard, and shard after growing by one.

    ``size`` is the text's UTF-8 length plus one (NULL counts as empty).
    Slots count from 0 without gaps in every shard.  Repeated keys share a
    shard and get slots of their own; NULL keys share one shard.  Further
    columns of ``docs`` are not carried.
    """

    def jump(n: int):
        @F.pandas_udf("int")
        def shard_of(keys: pd.Series) -> pd.Series:
            return pd.Series(jump_hash(keys.to_numpy(np.int64), n).astype(np.int32))
        return shard_of

    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    hashed = F.xxhash64(F.col(f"`{key}`"))
    placed = docs.select(
        F.col(f"`{key}`").alias(key), (F.octet_length(whole) + F.lit(1)).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).cast("long").alias("text_crc32"),
        jump(shards)(hashed).alias("shard"), jump(shards + 1)(hashed).alias("grown_shard"))
    return with_places(tagged(placed, "shards"), "shard", "slot").select(
        key, "size", "text_crc32", "shard", "slot", "grown_shard")
