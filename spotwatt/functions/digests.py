"""Content digests that are independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(columns: Sequence[str], where: str = "true") -> Column:
    """Aggregate the rows matching ``where`` into a hex digest, or null if no rows match.

    Two independent 64-bit row hashes are summed, so partial aggregates can merge in any order and
    duplicate rows don't cancel out. Null flags are included because ``xxhash64`` skips nulls.
    """
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    first_sum, second_sum = (
        f"string(sum(if({where}, cast(xxhash64({seed}, {hash_args}) as decimal(20, 0)), null)))"
        for seed in (1, 2)
    )
    return F.expr(f"sha2(concat({first_sum}, ':', {second_sum}), 256)")
