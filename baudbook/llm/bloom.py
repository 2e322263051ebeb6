"""A fixed-size Bloom filter for pruning non-matching rows before a shuffle.

The filter is a table of 64-bit blocks, and each key sets three bits in one block. It is built and
probed with built-in functions only, and the broadcast size is bounded regardless of key count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.storage.scratch import materialize

_CELLS = 1 << 20
# The false positive rate is about 50% at this many keys, and 4% at a quarter as many.
CAPACITY = 32 * _CELLS


def screen(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `build_df` on `keys`.

    Each row appears in exactly one output. Key columns must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    block_index = F.expr(f"pmod({hash_sql}, {_CELLS})").alias("_cell")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (32, 40, 48)
        )
    )
    bloom_df = materialize(
        build_df.groupBy(block_index).agg(F.bit_or(bitmask).alias("_set"))
    )
    probed_df = rows.select("*", block_index, bitmask.alias("_bits")).join(
        F.broadcast(bloom_df), "_cell", "left"
    )
    might_match = F.expr("(_set & _bits) <=> _bits")
    return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
        ~might_match
    ).select(*rows.columns)
