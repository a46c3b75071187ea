"""Show date recommendations using item-based collaborative filtering.

The affinity from one date to another is the fraction of its audience that also attended the other,
damped for popular dates. A fan's score for a candidate is the sum of the affinities from the dates
they attended. Every candidate is scored by multiplying blocks of fans with tiles of the affinity matrix.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_size,
    col,
    collect_list,
    date_from_unix_date,
    desc,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from stagedoor.models.visits import FAN_ID_COLUMN, collect_fan_dates
from stagedoor.operators.cooccurrence import count_cooccurrences
from stagedoor.operators.sizing import get_shuffle_partitions
from stagedoor.operators.survivors import top_per_key
from stagedoor.storage.scratch import materialize

POPULARITY_DAMPING = 0.3
# Raising affinities to this power lets a few strong links outweigh many weak ones.
SHARPNESS = 2.0
MIN_VISITS_FOR_HOLDOUT = 5

FANS_PER_BLOCK = 200_000
CELLS_PER_TILE = 8_000_000

# Sentinel day appended to every fan's history. It gives each candidate a tiny score based on
# audience size, so short recommendation lists fall back to popular dates.
_EVERYONE = -(2**31)
_SCORE_EPSILON = 1e-15

_RECOMMENDATION_SCHEMA = f"{FAN_ID_COLUMN} string, day int, score double"


def recommend_with_holdout(attendance: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend dates after holding out each frequent fan's middle visit, which is returned as ``hidden_date``."""
    middle_date = expr("dates[(size(dates) - 1) DIV 2]")
    has_enough_visits = array_size("dates") >= MIN_VISITS_FOR_HOLDOUT
    with_holdout = collect_fan_dates(attendance).withColumn(
        "hidden_date", when(has_enough_visits, middle_date)
    )
    histories = materialize(
        with_holdout.withColumn("dates", array_except("dates", array("hidden_date")))
    )
    return recommend(histories, limit).join(
        histories.select(FAN_ID_COLUMN, "hidden_date"), FAN_ID_COLUMN
    )


def recommend(
    histories: DataFrame, limit: int = 10, cells_per_tile: int = CELLS_PER_TILE
) -> DataFrame:
    """Return each fan's top ``limit`` unvisited dates, chosen from those that appear in any fan's ``dates``."""
    fans = histories.select(
        FAN_ID_COLUMN, transform("dates", lambda day: unix_date(day)).alias("days")
    )
    audience_sizes = materialize(
        fans.select(explode("days").alias("day")).groupBy("day").count()
    )
    n_tiles = max(1, math.ceil(audience_sizes.count() ** 2 / cells_per_tile))
    n_blocks = max(
        get_shuffle_partitions(fans), math.ceil(fans.count() / FANS_PER_BLOCK)
    )

    # A cell is one (fan block, candidate tile) pair. Each cell gets its own partition.
    tiled = _compute_affinities(fans, audience_sizes).groupBy(
        "item", pmod("other", lit(n_tiles)).alias("tile")
    )
    model = tiled.agg(
        collect_list(struct("other", "affinity")).alias("row")
    ).selectExpr(
        "item",
        "row.other",
        "row.affinity",
        f"explode(sequence(tile, {n_blocks * n_tiles - 1}, {n_tiles})) AS cell",
    )
    first_cell = pmod(F.hash(FAN_ID_COLUMN), lit(n_blocks)) * n_tiles
    cells = explode(sequence(first_cell, first_cell + (n_tiles - 1))).alias("cell")
    fan_cells = fans.select(
        FAN_ID_COLUMN, array_append("days", _EVERYONE).alias("days"), cells
    )
    fan_cells, model = (
        df.repartitionById(n_blocks * n_tiles, "cell").groupBy("cell")
        for df in (fan_cells, model)
    )
    scored = fan_cells.cogroup(model).applyInPandas(
        partial(_top_candidates_in_tile, limit=limit), _RECOMMENDATION_SCHEMA
    )
    top = top_per_key(scored, [FAN_ID_COLUMN], [desc("score"), "day"], limit)
    return top.select(
        FAN_ID_COLUMN, "place", date_from_unix_date("day").alias("show_date"), "score"
    )


def _compute_affinities(fans: DataFrame, audience_sizes: DataFrame) -> DataFrame:
    cooccurrences = count_cooccurrences(fans, "days")
    for join_key in ("item", "other"):
        cooccurrences = cooccurrences.join(
            audience_sizes.toDF(join_key, f"{join_key}_fans"), join_key
        )
    strength = (
        col("shared") / col("item_fans") / F.pow("other_fans", POPULARITY_DAMPING)
    )
    affinities = cooccurrences.select(
        "item", "other", F.pow(strength, SHARPNESS).alias("affinity")
    )
    popularity_fallback = audience_sizes.select(
        lit(_EVERYONE), "day", log1p("count") * _SCORE_EPSILON
    )
    return affinities.union(popularity_fallback).withColumn(
        "affinity", col("affinity").cast("float")
    )


def _top_candidates_in_tile(
    fans: pd.DataFrame, model: pd.DataFrame, *, limit: int
) -> pd.DataFrame:
    """Return each fan's highest-scoring unvisited candidates within one tile."""
    if fans.empty or model.empty:
        return pd.DataFrame()
    # Sort to fix the floating-point summation order, so scores are deterministic.
    fans, model = fans.sort_values(FAN_ID_COLUMN), model.sort_values("item")
    sources = pd.Index(model["item"])
    candidates = pd.Index(np.unique(np.concatenate(model["other"].to_list())))
    affinity = np.zeros((len(sources), len(candidates)), np.float32)
    for row, other_days, values in zip(affinity, model["other"], model["affinity"]):
        row[candidates.searchsorted(other_days)] = values

    k = min(limit, len(candidates))
    batch_size = max(1, CELLS_PER_TILE // max(affinity.shape))
    results = []
    for batch in (
        fans.iloc[start : start + batch_size]
        for start in range(0, len(fans), batch_size)
    ):
        scores = (
            _build_visited_mask(batch["days"], sources).astype(np.float32) @ affinity
        )
        scores[_build_visited_mask(batch["days"], candidates)] = -1
        top_idx = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        top_k = {
            "day": candidates[top_idx.ravel()],
            "score": np.take_along_axis(scores, top_idx, 1).ravel().astype(float),
        }
        results.append(
            pd.DataFrame(
                {FAN_ID_COLUMN: batch[FAN_ID_COLUMN].to_numpy().repeat(k), **top_k}
            )
        )
    return pd.concat(results).query("score >= 0")


def _build_visited_mask(days: pd.Series, columns: pd.Index) -> np.ndarray:
    """Build a boolean fan-by-day matrix marking which of the days in ``columns`` each fan attended."""
    row_idx = np.repeat(np.arange(len(days)), days.map(len))
    col_idx = columns.get_indexer(np.concatenate(days.to_list()))
    mask = np.zeros((len(days), len(columns)), bool)
    mask[row_idx[col_idx >= 0], col_idx[col_idx >= 0]] = True
    return mask
