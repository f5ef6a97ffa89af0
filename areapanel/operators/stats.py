"""Statistics over feature columns: summaries, standardisation, correlation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from areapanel.functions.scalar import round_half_even


def scalar_row(df: DataFrame) -> Row:
    """The single row of a global aggregate, fetched to the driver.

    Only for results that are one row by construction (sums, means,
    deviations of a few columns): what reaches the driver is a handful of
    numbers, never table rows.
    """
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one summary row, got {len(rows)}")
    return rows[0]


def standardize(df: DataFrame, cols, prefix: str = "z_") -> DataFrame:
    """Add z-scores ``(x - mean) / population deviation`` for ``cols``.

    A constant column gives 0. The means and deviations are fitted in one
    global aggregate and applied as literals, so scoring is a projection.
    """
    cols = list(cols)
    stats = scalar_row(
        df.agg(
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
        )
    )
    out = {}
    for i, c in enumerate(cols):
        mean, dev = stats[f"m_{i}"], stats[f"s_{i}"]
        if mean is None or not dev:
            out[f"{prefix}{c}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[f"{prefix}{c}"] = (F.col(c) - F.lit(mean)) / F.lit(dev)
    return df.withColumns(out)


def _pair_r(a: str, b: str) -> Column:
    """Pearson r of a and b over rows where both are present; null when undefined."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    xa = F.when(both, F.col(a).cast("double"))
    xb = F.when(both, F.col(b).cast("double"))
    n = F.count_if(both)
    sa, sb = F.stddev_pop(xa), F.stddev_pop(xb)
    r = F.when((n >= 2) & (sa > 0) & (sb > 0), F.covar_pop(xa, xb) / (sa * sb))
    # the ratio can leave [-1, 1] by rounding error
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def pairwise_correlation(df: DataFrame, cols, group_cols=(), scale: int | None = 2) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, as a long table.

    One grouped aggregate computes each unordered pair once (rows where both
    values are present); the ordered pairs, diagonal included, are then
    generated from that row. ``r`` is null when fewer than two rows have
    both values or either is constant over them, and is rounded half to even
    to ``scale`` places unless ``scale`` is None.
    """
    cols = list(cols)
    group_cols = list(group_cols)
    pairs = list(combinations(range(len(cols)), 2)) + [(i, i) for i in range(len(cols))]
    aggs = [_pair_r(cols[i], cols[j]).alias(f"r_{i}_{j}") for i, j in pairs]
    wide = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)

    def cell(i, j):
        r = F.col(f"r_{min(i, j)}_{max(i, j)}")
        return round_half_even(r, scale) if scale is not None else r

    entries = [
        F.struct(F.lit(cols[i]).alias("feature_a"), F.lit(cols[j]).alias("feature_b"), cell(i, j).alias("r"))
        for i in range(len(cols))
        for j in range(len(cols))
    ]
    return wide.select(*group_cols, F.inline(F.array(*entries)))
