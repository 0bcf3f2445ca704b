"""Drift: how far each feature's distribution moved from that of the earlier days.

One pass sketches the quantiles of every feature and day. Sketches of parts of the
data merge, so only they are shuffled. The distributions are compared from them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.functions.exprs import present

STEPS = 4000


def greatest_distance(day: np.ndarray, earlier: Sequence[np.ndarray], sizes: Sequence[int]) -> float:
    """Greatest difference between two distribution functions, given by their quantiles.

    The second is that of several samples of these ``sizes`` together.
    """
    at = np.unique(np.concatenate([day, *earlier]))
    share = lambda quantiles: np.searchsorted(quantiles, at, "right") / len(quantiles)
    mixed = sum(n * share(quantiles) for n, quantiles in zip(sizes, earlier)) / sum(sizes)
    return float(np.abs(share(day) - mixed).max())


def feature_drift(rows: DataFrame, features: Sequence[str], day: str = "day", steps: int = STEPS) -> DataFrame:
    """``day, feature, day_values, earlier_values, drift`` for every day but the first.

    ``drift`` is the Kolmogorov-Smirnov distance between the day and all earlier days
    together, NULL where either has no value; NULL and NaN values are left out. Each
    distribution is known to within about ``1.1 / steps``, so the distance is off by
    at most ``2.2 / steps``. Rows without a day don't count.
    """
    # The middle of each of ``steps`` equal shares of the values.
    shares = F.split(F.lit(" ".join(str((k + 0.5) / steps) for k in range(steps))), " ").cast("array<double>")
    number = {c: F.when(present(c), F.col(c)) for c in features}
    sketches = rows.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(
        *(F.struct(F.count(v).alias("n"), F.percentile_approx(v, shares, 10 * steps).alias("quantiles")).alias(c) for c, v in number.items())
    )
    listed = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`.n"), F.col(f"`{c}`.quantiles")) for c in features))

    def compare(days: pa.Table) -> pa.Table:
        days = days.sort_by("day").to_pylist()
        found = []
        for k, own in enumerate(days[1:], 1):
            earlier = [other for other in days[:k] if other["n"]]
            sizes = [other["n"] for other in earlier]
            drift = None
            if own["n"] and earlier:
                drift = greatest_distance(np.array(own["quantiles"]), [np.array(e["quantiles"]) for e in earlier], sizes)
            found.append((own["day"], own["feature"], own["n"], sum(sizes), drift))
        kinds = {"day": pa.int64(), "feature": pa.string(), "day_values": pa.int64(), "earlier_values": pa.int64(), "drift": pa.float64()}
        columns = zip(*found) if found else [[] for _ in kinds]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))

    # A task holds the sketches of one feature: 32 KB a day.
    return (
        sketches.select(F.col("day").cast("long"), F.inline(listed))
        .groupBy("feature")
        .applyInArrow(compare, "day long, feature string, day_values long, earlier_values long, drift double")
    )
