"""Reproducible splits and folds from a hash of a key column.

``randomSplit`` and ``rand(seed)`` depend on how the input is partitioned, so
the same seed can give another split on another cluster.  Here a row's side
depends only on (seed, key): rows sharing a key always fall together, any
partitioning gives the same split, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def hash_fraction(key: Column | str, seed: int, salt: str = "split") -> Column:
    """A value in [0, 1), uniform over keys, fixed by (seed, salt, key)."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(salt), k)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def split_label(key: Column | str, weights: Sequence[float] = (0.8, 0.2), seed: int = 1234, names: Sequence[str] = ("train", "test")) -> Column:
    """Name of the side each row falls on, by cumulative normalised weights."""
    total = float(sum(weights))
    u = hash_fraction(key, seed)
    expr = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = F.when(u < F.lit(edge), F.lit(name)) if expr is None else expr.when(u < F.lit(edge), F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def train_test_split(df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) sides of about the given weights."""
    side = split_label(key, weights, seed)
    return df.where(side == F.lit("train")), df.where(side == F.lit("test"))


def fold_index(key: Column | str, folds: int = 3, seed: int = 1234) -> Column:
    """Fold number 0 .. folds-1, fixed by (seed, key); rows sharing a key share a fold."""
    return F.floor(hash_fraction(key, seed, salt="fold") * F.lit(folds)).cast("int")
