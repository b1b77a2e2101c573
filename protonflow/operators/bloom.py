"""Bloom filter for pre-filtering a large table by a smaller table's keys without shuffling it."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two keys per word give a false positive rate of about 1 in 3,000.
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 8
# Cap the filter at 32 MiB. Exceeding its capacity only raises the false positive rate.
_MAX_WORDS = 2**22


def bloom_might_contain(keys: DataFrame, key: str, n_keys: int) -> Column:
    """Build a Bloom filter predicate that tests whether ``key`` might be in ``keys``.

    ``n_keys`` is the approximate key count. False positives are rare and false negatives cannot
    occur. The filter's size is bounded, so unlike a broadcast join it works for any number of
    keys. The result depends only on the key and is never null.
    """
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = F.pmod(F.hash(key), F.lit(n_words))
    key_hash = F.xxhash64(key)
    shifts = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    word_indices, word_masks = (
        keys.groupBy(word_index).agg(F.bit_or(mask)).toArrow().columns
    )
    words = np.zeros(n_words, np.int64)
    words[word_indices.to_numpy()] = word_masks.to_numpy()
    bitset = keys.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return F.bitwise_not(F.get(bitset, word_index)).bitwiseAND(mask) == 0
