"""Hilbert-curve keys: rows that are close in several dimensions get close keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.operators.numbering import running_totals


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer cells (rows x dimensions, ``bits`` each).

    Skilling's transposition: undo the rotations from the top bit down, Gray-encode, and
    interleave the bits. Vectorised over the rows.
    """
    x = [cells[:, d].astype(np.int64) for d in range(cells.shape[1])]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(n):
            flip = (x[d] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            if d:
                x[d] = x[d] ^ swap
    for d in range(1, n):
        x[d] = x[d] ^ x[d - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity = np.where(x[-1] & (1 << level), parity ^ ((1 << level) - 1), parity)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(n):
            key = (key << 1) | (((x[d] ^ parity) >> level) & 1)
    return key


def _with_text_ranks(df: DataFrame, name: str, rank: str) -> DataFrame:
    """``df`` plus ``rank``: how many rows have a smaller text in column ``name``, by whole value."""
    values = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("_rows"))
    return df.join(running_totals(values, [name], "_rows", rank).drop("_rows"), name, "left")


def with_curve_key(df: DataFrame, dimensions: list[str], bits: int, key: str) -> DataFrame:
    """Add ``key``, the Hilbert index of each row on a grid over ``dimensions``.

    Every dimension is cut at its approximate quantiles into at most ``2 ** bits`` cells, so
    the grid follows the data; a value that fills several quantiles fills one cell. Texts count by
    their place in binary order, however alike they begin, and a frequent one takes up its share of
    the grid. Nulls and NaN lie in the first cell. The quantiles are one bounded row on the driver.
    """
    if bits * len(dimensions) > 62:
        raise ValueError("a curve key holds at most 62 bits")
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    columns, ranks = df.columns, []
    for i, name in enumerate(dimensions):
        if isinstance(df.schema[name].dataType, T.StringType):
            df = _with_text_ranks(df, name, f"_rank{i}")
            name = f"_rank{i}"
        ranks.append(name)
    numbers = [F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in ranks]
    row = df.agg(*[F.percentile_approx(x, shares, 20_000).alias(f"d{i}")
                   for i, x in enumerate(numbers)]).first()
    cuts = [np.array(q or [], dtype=float) for q in row]
    cuts = [cut if rank not in columns else np.unique(cut) for cut, rank in zip(cuts, ranks)]

    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(cut, c.to_numpy(float), side="left"))
                 for c, cut in zip(columns, cuts)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return df.select(*columns, index(*numbers).alias(key))
