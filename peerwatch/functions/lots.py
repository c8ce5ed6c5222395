"""Deterministic sampling based on id hashes, unaffected by task retries or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_column

DEFAULT_SEED = 42


def sampling_hash(id_col: Column | str, seed: int | str = DEFAULT_SEED) -> Column:
    """Return a seeded hash of an id. The N lowest hashes form a uniform sample for any N."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(id_col)))


def is_held_out(id_col: Column | str) -> Column:
    """Check whether an id is in the 25% holdout set excluded from model training."""
    return F.md5(id_col) < "4"


def hash_randint(
    salt: str, upper_bound: Column | int, *id_cols: Column | str
) -> Column:
    """Return a uniform integer in [0, `upper_bound`), independent for each `salt`."""
    return F.pmod(F.xxhash64(F.lit(salt), *id_cols), F.lit(upper_bound)).cast("int")
