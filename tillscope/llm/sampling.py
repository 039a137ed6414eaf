"""Deterministic, size-bounded sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**52


def bounded_sample(
    df: DataFrame, max_rows: int, key_column: str, seed: int = 0
) -> DataFrame:
    """Return up to `max_rows` rows with the smallest seeded key hashes, regardless of partitioning.

    A hash threshold prefilters rows during the scan, so the number of rows shuffled for the final
    top-k does not grow with the number of tasks.
    """
    key_hash = pmod(xxhash64(lit(seed), key_column), lit(_HASH_RANGE))
    fraction = min(1.0, (1.2 * max_rows + 200) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
