"""Groups of nearby municipalities with more cases than chance explains: a circular scan statistic.

Every municipality is the centre of growing circles.  A circle scores by how much more
likely its cases are if their rate differs inside and outside; replicas that spread the
same number of cases by chance show how high the best score gets without any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.operators.joins import is_bounded

#: Municipalities at most: each task holds all of them, with their cases in every replica.
MOST_MUNICIPALITIES = 50_000
#: Scores closer than this count as equal.
EQUAL_SCORES = 1e-9

RESULT = "centre string, municipalities long, radius double, cases long, expected double, score double, p_value double"


def circle_scores(cases: np.ndarray, expected: np.ndarray, total: float) -> np.ndarray:
    """Log-likelihood ratio of circles with ``cases`` where ``expected`` of ``total`` are due; 0 without an excess."""
    scores = np.zeros(cases.shape)
    over = cases > expected
    inside, due = cases[over].astype(float), np.broadcast_to(expected, cases.shape)[over]
    outside = total - inside
    scores[over] = inside * np.log(inside / due) + outside * np.log(np.where(outside > 0, outside, 1) / (total - due))
    return scores


def _distances(towns: pd.DataFrame, lon: float, lat: float) -> np.ndarray:
    return np.hypot(towns["lon"].to_numpy() - lon, towns["lat"].to_numpy() - lat)


def _best_circle(towns: pd.DataFrame, chance: np.ndarray, lon: float, lat: float) -> tuple:
    """Radius, cases, expected cases and score of the best circle around a point, and the best score in each replica.

    ``towns`` are those with a base; others change no score.
    """
    away = _distances(towns, lon, lat)
    order = np.argsort(away, kind="stable")
    away, base = away[order], towns["base"].to_numpy()[order].cumsum()
    # towns at the same distance enter together
    ends = np.flatnonzero(np.append(away[1:] > away[:-1], True) & (2 * base <= base[-1]))
    if not len(ends):
        return 0.0, 0, 0.0, 0.0, np.zeros(len(chance))
    inner = order[: ends[-1] + 1]
    cases = towns["cases"].to_numpy()
    total, counts = cases.sum(), cases[inner].cumsum()[ends]
    expected = total * base[ends] / base[-1]
    scores = circle_scores(counts, expected, total)
    best = np.flatnonzero(scores >= scores.max() - EQUAL_SCORES)[0]
    replicas = circle_scores(chance[:, inner].cumsum(axis=1)[:, ends], expected, total).max(axis=1)
    return away[ends[best]], counts[best], expected[best], scores[best], replicas


def spatial_clusters(towns: DataFrame, replicas: int = 99, seed: int = 0) -> DataFrame:
    """Clusters that share no municipality, the highest score first chosen.

    ``towns`` has one row per municipality: codigo_ibge, lon, lat, cases and base, the
    count that cases are expected in proportion to.  A circle holds at most half of the
    total base.  ``p_value`` is the share of replicas, the data counted as one of them,
    whose best circle scores as high.  The same seed gives the same replicas.
    """
    spark = towns.sparkSession
    if not is_bounded(towns, MOST_MUNICIPALITIES):
        raise ValueError(f"more than {MOST_MUNICIPALITIES} municipalities")
    known = towns.select("codigo_ibge", "lon", "lat", "cases", "base").toPandas().sort_values("codigo_ibge", ignore_index=True)
    based = known[known["base"] > 0].reset_index(drop=True)
    if not known["cases"].sum():
        return spark.createDataFrame([], RESULT)
    shares = based["base"].to_numpy() / based["base"].sum()
    chance = np.random.default_rng(seed).multinomial(int(based["cases"].sum()), shares, size=replicas)
    shared = spark.sparkContext.broadcast((based, chance))

    def best_circles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_best_circle(*shared.value, lon, lat) for lon, lat in zip(batch["lon"], batch["lat"])]
            columns = dict(zip(("radius", "cases", "expected", "score", "replicas"), zip(*found)))
            yield pd.DataFrame({"centre": batch["codigo_ibge"], **{name: list(values) for name, values in columns.items()}})

    centres = spark.createDataFrame(known[["codigo_ibge", "lon", "lat"]]).repartition(
        4 * spark.sparkContext.defaultParallelism, F.col("codigo_ibge"))
    circles = centres.mapInPandas(best_circles, "centre string, radius double, cases long, expected double, score double, "
                                                "replicas array<double>").toPandas()
    highest = np.stack(circles["replicas"]).max(axis=0)
    circles["rounded"] = circles["score"].round(9)
    places, taken, rows = known.set_index("codigo_ibge"), np.zeros(len(known), bool), []
    for circle in circles[circles["rounded"] > 0].sort_values(["rounded", "centre"], ascending=[False, True]).itertuples():
        inside = _distances(known, *places.loc[circle.centre, ["lon", "lat"]]) <= circle.radius
        if not (inside & taken).any():
            taken |= inside
            reached = int((highest >= circle.score - EQUAL_SCORES).sum())
            rows.append((circle.centre, int(inside.sum()), float(circle.radius), int(circle.cases), float(circle.expected),
                         float(circle.score), (1 + reached) / (1 + replicas)))
    return spark.createDataFrame(rows, RESULT)
