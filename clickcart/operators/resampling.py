"""Confidence intervals for rates, by redrawing visitors.

Visitors with equal sums are alike to a redraw: ``n`` of them are together drawn
Poisson(n) times. So visitors are first counted by their sums, and only those few
distinct rows are redrawn, however many visitors there are. The draws of a row depend
on its values alone, so reruns and other partitionings give the same intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.session import ship_package

DRAWS = 2000


def redrawn_sums(units: DataFrame, group: str, columns: list[str], draws: int = DRAWS) -> DataFrame:
    """Sums of ``columns`` per ``group`` in each of ``draws`` redraws of its units.

    ``units`` has one row per unit and group, with whole numbers in ``columns``.
    Returns ``group``, ``draw`` and the sums; each group is redrawn on its own.
    """
    ship_package(units.sparkSession)
    alike = units.groupBy(group, *columns).agg(F.count(F.lit(1)).alias("units"))

    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, *values, n in batch[[group, *columns, "units"]].itertuples(index=False):
                times = np.random.default_rng([crc32(name.encode()), *values]).poisson(n, draws)
                total = sums.setdefault(name, np.zeros((draws, len(columns)), dtype=np.int64))
                total += times[:, None] * np.array(values, dtype=np.int64)
        for name, total in sums.items():
            yield pd.DataFrame(total, columns=columns).assign(**{group: name, "draw": np.arange(draws)})

    schema = ", ".join([f"{group} string", "draw long", *(f"{c} long" for c in columns)])
    parts = alike.where(F.col(group).isNotNull()).mapInPandas(redraw, schema)
    return parts.groupBy(group, "draw").agg(*(F.sum(c).alias(c) for c in columns))
