"""Groups of countries whose transport CO2 has a similar make-up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.plans.analyses import FIGURE_YEAR

SHARES = {"aviation": "Aviation", "railways": "Railways", "road": "Road", "shipping": "Shipping", "other": "Other"}
GROUPS = 5


def group_profiles(profiles: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """A group number from 0 for every row, such that no single move lowers the squared distances.

    Equal rows share a group and are moved together. Starts from rows far from
    each other and moves rows while that helps.
    """
    points, which, weight = np.unique(profiles, axis=0, return_inverse=True, return_counts=True)
    which = which.ravel()
    k = min(groups, len(points))
    chosen = [int(np.argmax(weight))]
    while len(chosen) < k:
        far = np.min([((points - points[c]) ** 2).sum(axis=1) for c in chosen], axis=0)
        chosen.append(int(np.argmax(far)))
    group = np.argmin([((points - points[c]) ** 2).sum(axis=1) for c in chosen], axis=0)
    moved = True
    while moved:
        moved = False
        for i, (point, w) in enumerate(zip(points, weight)):
            sizes = np.bincount(group, weight, k)
            own = group[i]
            if sizes[own] == w:
                continue
            centres = np.array([np.average(points[group == g], axis=0, weights=weight[group == g]) for g in range(k)])
            distance = ((centres - point) ** 2).sum(axis=1)
            cost = distance * sizes * w / (sizes + w)
            cost[own] = distance[own] * sizes[own] * w / (sizes[own] - w)
            best = int(np.argmin(cost))
            if cost[best] < cost[own] - 1e-12:
                group[i], moved = best, True
    return group[which]


def country_peer_groups(panel: DataFrame, year: int = FIGURE_YEAR, groups: int = GROUPS) -> DataFrame:
    """The share of each transport type in a country's CO2 of the year, and its group of peers.

    ``panel`` holds (country_code, type, month, co2). distance is that from the
    mean shares of the group. Countries are few by nature, so one task groups
    them all; what they emit is summed up before.
    """
    kinds = [F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("co2"))), F.lit(0.0)).alias(name) for name, kind in SHARES.items()]
    totals = (panel.where(F.year("month") == year).groupBy("country_code").agg(F.sum("co2").alias("whole"), *kinds)
              .where(F.col("whole") > 0))
    shares = totals.select("country_code", *[(F.col(name) / F.col("whole")).alias(name) for name in SHARES])

    def assign(countries: pd.DataFrame) -> pd.DataFrame:
        profiles = countries[list(SHARES)].to_numpy()
        group = group_profiles(profiles, groups)
        centres = np.array([profiles[group == g].mean(axis=0) for g in range(group.max() + 1)])
        return countries.assign(peer_group=group + 1, distance=np.sqrt(((profiles - centres[group]) ** 2).sum(axis=1)))

    columns = ", ".join(f"{name} double" for name in SHARES)
    return shares.groupBy().applyInPandas(assign, f"country_code string, {columns}, peer_group int, distance double")
