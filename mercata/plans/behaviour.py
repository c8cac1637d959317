"""Groups of persons who buy alike, by how recently, how often and for how much they bought.

Persons are compared on the logarithms of the three measures, each scaled to
unit spread. The centres are found on a summary: persons whose scaled measures
are equal, or close together if there are too many different ones, form a cell
with its number of persons and their exact mean. The number of cells is bounded,
so the search runs on the driver from many starting points. Two last steps over
all persons then settle the centres exactly.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, days_between
from mercata.plans.customers import PERSON, person_paid_orders
from mercata.plans.trends import TS
from mercata.session import ensure_checkpoint_dir
from mercata.sources.tables import Marketplace

MEASURES = ("recency_days", "total_orders", "total_spent")
SCALED = ("x", "y", "z")


def person_measures(t: Marketplace) -> DataFrame:
    """Per paying person, days since the last purchase (counted from anybody's last), orders and spend."""
    orders = person_paid_orders(t)
    latest = orders.agg(F.max(TS).alias("latest"))
    persons = orders.groupBy(PERSON).agg(
        F.max(TS).alias("last"), F.count(F.lit(1)).alias("total_orders"), F.sum("paid").cast(MONEY).alias("total_spent")
    )
    return persons.join(F.broadcast(latest)).select(PERSON, days_between("latest", "last").alias("recency_days"), "total_orders", "total_spent")


def scaled_measures(persons: DataFrame) -> DataFrame:
    """Adds the scaled logarithm of each measure; one that is the same for all is 0."""
    logs = {m: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in MEASURES}
    facts = persons.agg(*[f(x).alias(f"{n}_{m}") for m, x in logs.items() for n, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    for name, (m, x) in zip(SCALED, logs.items()):
        mean, spread = facts[f"mean_{m}"] or 0.0, facts[f"spread_{m}"] or 0.0
        persons = persons.withColumn(name, (x - F.lit(mean)) / F.lit(spread) if spread > 1e-9 else F.lit(0.0))
    return persons


def summary(persons: DataFrame, most: int) -> np.ndarray:
    """At most `most` cells of persons with like measures: rows of their number and mean measures."""
    width = 0.0
    while True:
        keys = [F.floor(F.col(c) / width).alias(f"cell_{c}") if width else F.col(c).alias(f"cell_{c}") for c in SCALED]
        cells = persons.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in SCALED])
        found = cells.select("n", *SCALED).limit(most + 1).toPandas().to_numpy(float)
        if len(found) <= most:
            return found
        width = width * 2 or 0.02


def best_centres(cells: np.ndarray, groups: int, starts: int = 30, steps: int = 200) -> np.ndarray:
    """Centres with the least squared distance to the cells, of those reached from `starts` random beginnings."""
    rng = np.random.default_rng(7)
    weight, points = cells[:, 0], cells[:, 1:]
    best, least = points[:0], np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), 1, p=weight / weight.sum())]
        while len(centres) < groups:
            near = ((points[:, None] - centres) ** 2).sum(2).min(1) * weight
            if near.sum() <= 0:
                break
            centres = np.vstack((centres, points[rng.choice(len(points), p=near / near.sum())]))
        for _ in range(steps):
            distance = ((points[:, None] - centres) ** 2).sum(2)
            own = distance.argmin(1)
            size = np.bincount(own, weight, len(centres))
            sums = np.stack([np.bincount(own, weight * x, len(centres)) for x in points.T], 1)
            moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-12)[:, None], centres)
            if np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        error = float((distance.min(1) * weight).sum())
        if error < least:
            best, least = centres, error
    return best


def nearest(centres: np.ndarray) -> Column:
    """The number of the nearest centre, from 0; the first of equally near ones."""
    distance = [reduce(Column.__add__, [(F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SCALED, centre)]) for centre in centres]
    return F.array_position(F.array(*distance), F.array_min(F.array(*distance))).cast("int") - 1


def customer_behaviour_groups(t: Marketplace, groups: int = 4, most_cells: int = 50_000) -> DataFrame:
    """Every paying person's measures and group, from 1 for the group that spends most on average. Persons alike in all measures share one."""
    ensure_checkpoint_dir(t.spark)
    persons = scaled_measures(person_measures(t).checkpoint(eager=True))
    cells = summary(persons, most_cells)
    if not len(cells):
        return persons.select(PERSON, *MEASURES, F.lit(1).alias("behaviour_group"))
    centres = best_centres(cells, groups)
    for _ in range(2):
        found = persons.groupBy(nearest(centres).alias("own")).agg(*[F.avg(c).alias(c) for c in SCALED], F.avg("total_spent").alias("spent")).collect()
        for row in found:
            centres[row["own"]] = [row[c] for c in SCALED]
    spending = sorted(found, key=lambda row: (-row["spent"], row["own"]))
    rank = {row["own"]: k + 1 for k, row in enumerate(spending)}
    labels = F.array(*[F.lit(rank.get(k, len(rank) + 1)) for k in range(len(centres))])
    return persons.select(PERSON, *MEASURES, F.element_at(labels, nearest(centres) + 1).alias("behaviour_group"))
