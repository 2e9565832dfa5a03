"""Bottom-k fingerprints of documents.

A fingerprint holds the k smallest hashes of a text's word shingles. Fingerprints of parts merge
into that of the whole, and two of them tell how alike their texts are, how much of one lies in
the other, and how many distinct shingles there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodcast.llm.text import shingle_set

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
#: Hashes are cut to 63 bits, so that signed comparison orders them.
HASH_RANGE = 2.0**63


def sketch_of(text: str | None, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The ``size`` smallest distinct shingle hashes of a text in ascending order."""
    return np.unique(shingle_set(text, width) >> np.uint64(1))[:size].astype(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def bottom_k(texts: pd.Series) -> pd.Series:
    """Fingerprint column of a text column. A null text, or one without words, has an empty one."""
    return pd.Series([sketch_of(text) for text in texts], dtype=object)


def merged(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Fingerprint of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty fingerprints are alike."""
    union = merged(left, right, size)
    both = F.size(F.array_intersect(F.array_intersect(union, left), right))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union)).cast("double")


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact for texts with fewer than ``size``."""
    largest = F.element_at(sketch, -1).cast("double")
    return F.when(F.size(sketch) < size, F.size(sketch)).otherwise((size - 1) * HASH_RANGE / largest).cast("double")


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``part`` that also lie in ``whole``, 0 to 1."""
    alike, of_part = resemblance(part, whole, size), distinct_shingles(part, size)
    shared = alike / (1 + alike) * (of_part + distinct_shingles(whole, size))
    return F.when(of_part == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / of_part))


def as_text(sketch: Column) -> Column:
    """The fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.concat_ws("", F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")))
