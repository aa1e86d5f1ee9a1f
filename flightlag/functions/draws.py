"""Deterministic pseudorandom draws derived from a row's key.

``rand`` and ``randomSplit`` depend on how rows are partitioned and ordered, so a recomputed task
can move a row from the training set into the test set. Hashing the key avoids this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform_draw(key_col: str, seed: int, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Draws with different seeds or salts are independent."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), key_col)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
