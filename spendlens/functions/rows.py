"""Whole-row fingerprints.

Deduplicating whole rows needs every column in the comparison, but only some
columns are needed afterwards. A 96-bit fingerprint (xxhash64 and murmur3 of
the other columns, plus a mask of which of them are NULL, since the hash
functions skip NULLs) stands in for those columns, so only the needed ones
cross the shuffle. Rows equal in every column always share a fingerprint;
rows that differ get equal fingerprints with probability about 2^-96.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT = ("_row_fp64", "_row_fp32")


def _null_masks(names: Sequence[str]) -> list[Column]:
    masks = []
    for start in range(0, len(names), 62):
        chunk = names[start : start + 62]
        bits = [F.when(F.col(f"`{c}`").isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(chunk)]
        mask = bits[0]
        for b in bits[1:]:
            mask = mask + b
        masks.append(mask)
    return masks


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two columns that together identify the values of ``columns`` (order-free)."""
    names = sorted(columns)
    if not names:
        return [F.lit(0).cast("long").alias(FINGERPRINT[0]), F.lit(0).alias(FINGERPRINT[1])]
    values = [F.col(f"`{c}`") for c in names] + _null_masks(names)
    return [F.xxhash64(*values).alias(FINGERPRINT[0]), F.hash(*values).alias(FINGERPRINT[1])]
