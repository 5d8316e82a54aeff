"""Approximate nearest-neighbour search for each fund's most correlated peers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    datediff,
    desc,
    explode,
    lit,
    pmod,
    transform,
    xxhash64,
)

from fundlake.functions.matrices import centred, inner_products, to_lists, to_matrix
from fundlake.functions.statistics import collect_ordered_by_date, has_distinct_values
from fundlake.operators.frames import top_per_group
from fundlake.operators.tiles import compare_in_tiles, group_sizes
from fundlake.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Calibrating on this many funds keeps recall within about one percentage point of the target.
_CALIBRATION_SAMPLE_SIZE = 500
# Rows per block when computing pairwise pivot correlations.
_BLOCK_SIZE = 1024
# Shards per task on each side (queries and candidates), roughly 100 MB per side.
_SHARDS_PER_TILE = 16


def find_correlated_funds(
    panel: DataFrame,
    count: int = 5,
    days: int = 365,
    recall: float = 0.97,
    tolerance: float = 0.005,
    shard_size: int = 2000,
) -> DataFrame:
    """Find each fund's ``count`` most correlated peers over the panel's last ``days`` days.

    Returns ``(amfi_code, position, peer_code, correlation)``. Only funds with a complete,
    non-constant return series in that window are eligible. About sqrt(n) of them serve as pivots.
    Each fund is assigned to one pivot, and probes that pivot and those it correlates with most.
    Correlations are exact, but a closer peer assigned to an unprobed pivot can be missed. The
    number of probes is therefore calibrated by brute-force search for a sample of funds, so that a
    ``recall`` fraction of their peers are within ``tolerance`` of the true top-``count`` cutoff.

    Pivots are grouped into tile-sized packs, so a fund's series is shuffled once per pack rather
    than once per pivot. No matrix product is larger than ``shard_size`` squared.
    """
    series = checkpoint(_recent_returns(panel, days))
    series = series.filter(
        col("last_date") == series.agg(F.max("last_date")).first()[0]
    )
    series = series.filter("eligible").select("amfi_code", "returns")
    broadcast = series.sparkSession.sparkContext.broadcast
    n_funds = series.count()
    pivots = broadcast(
        _choose_pivots(_sample_series(series, math.isqrt(n_funds), n_funds, "pivots"))
    )
    sample = broadcast(
        _sample_series(series, _CALIBRATION_SAMPLE_SIZE, n_funds, "trial")
    )
    # Every pivot has at least one fund, so ``count + 1`` probes always yield enough peers.
    n_probes = max(
        count + 1, _calibrate_probes(series, pivots, sample, count, recall, tolerance)
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot_ids = _probe_order(
                _normalise_returns(batch["returns"]), pivots.value, n_probes
            )
            yield batch.append_column("pivots", to_lists(pivot_ids))

    assigned = checkpoint(
        series.mapInArrow(
            assign_pivots,
            "amfi_code bigint, returns array<double>, pivots array<bigint>",
        )
    )
    tile_size = shard_size * _SHARDS_PER_TILE
    # Pack sizes vary, so leave 20% headroom to keep most packs within a single shard.
    n_packs = max(math.ceil(n_funds / (0.8 * tile_size)), 1)
    probed_packs = array_distinct(transform("pivots", lambda pivot: pivot % n_packs))
    queries = assigned.withColumn("pack", explode(probed_packs))
    # Duplicate series tie as peers, so keeping only ``count + 1`` of them does not affect results.
    candidates = top_per_group(
        assigned, ["returns"], ["amfi_code"], count + 1
    ).selectExpr(
        "amfi_code", "returns", "pivots[0] AS pivot", f"pivots[0] % {n_packs} AS pack"
    )
    pack_sizes = F.broadcast(checkpoint(group_sizes(queries, candidates, "pack")))
    neighbours = compare_in_tiles(
        queries.join(pack_sizes, "pack"),
        candidates.join(pack_sizes, "pack"),
        "pack",
        ("amfi_code", "amfi_code"),
        tile_size,
        lambda funds, peers: _nearest_neighbours_in_tile(
            funds, peers, count, shard_size
        ),
        "amfi_code bigint, peer_code bigint, correlation double",
    )
    ranked = top_per_group(
        neighbours, ["amfi_code"], [desc("correlation"), "peer_code"], count
    )
    return ranked.select("amfi_code", "position", "peer_code", "correlation")


def _recent_returns(panel: DataFrame, days: int) -> DataFrame:
    """Collect each fund's returns over its own last ``days`` days, with an eligibility flag."""
    is_eligible = (F.count("daily_return") == days) & has_distinct_values(
        col("daily_return")
    )
    return (
        panel.filter(datediff("last_date", "date") < days)
        .groupBy("amfi_code", "last_date")
        .agg(
            collect_ordered_by_date("daily_return").alias("returns"),
            is_eligible.alias("eligible"),
        )
    )


def _sample_series(series: DataFrame, size: int, n_funds: int, seed: str) -> pa.Table:
    """Deterministically sample ``size`` of ``n_funds`` series, filtering before collecting."""
    hash_bucket = pmod(xxhash64(lit(seed), "amfi_code"), lit(max(n_funds, 1)))
    return (
        series.filter(hash_bucket < 2 * size + 30)
        .orderBy(hash_bucket, "amfi_code")
        .limit(size)
        .toArrow()
    )


def _choose_pivots(sample: pa.Table) -> np.ndarray:
    """Select pivots from a sample of funds, so that dense regions get more pivots.

    Near-duplicates are dropped, so each pivot is assigned at least its own fund. Even for a
    billion funds with a year of returns each, the pivots take under 50 MB.
    """
    vectors = _normalise_returns(sample["returns"]).astype(np.float32)
    is_duplicate = np.zeros(len(vectors), bool)
    for start in range(0, len(vectors), _BLOCK_SIZE):
        is_similar = vectors[start : start + _BLOCK_SIZE] @ vectors.T > 1 - 1e-5
        is_duplicate[start : start + _BLOCK_SIZE] = np.tril(is_similar, start - 1).any(
            axis=1
        )
    return vectors[~is_duplicate]


def _probe_order(vectors: np.ndarray, pivots: np.ndarray, n_probes: int) -> np.ndarray:
    """Return the pivot indices to probe for each fund, starting with its assigned pivot.

    A fund is assigned to the pivot whose correlations with all pivots are closest to its own.
    Assigning by highest correlation would skew assignments towards one index-like fund.
    """
    pivots = pivots.astype(float)
    weighted = pivots @ (pivots.T @ pivots)
    assignments = np.argmax(
        vectors @ weighted.T - (weighted * pivots).sum(axis=1) / 2, axis=1
    )
    scores = vectors @ pivots.T
    scores[np.arange(len(assignments)), assignments] = np.inf
    return _top_k_indices(scores, n_probes)


def _calibrate_probes(
    series: DataFrame,
    pivots: Broadcast,
    sample: Broadcast,
    count: int,
    recall: float,
    tolerance: float,
) -> int:
    """Return the probe count needed to reach ``recall`` on ``sample``, within ``tolerance``."""

    def collect_top_scores(
        score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Score each sampled fund against all others; only the top scores leave the executors."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codes = sample.value["amfi_code"].to_numpy()
            vectors = _normalise_returns(sample.value["returns"])
            for batch in batches:
                scores = score_fn(vectors, _normalise_returns(batch["returns"]))
                scores[codes[:, None] == batch["amfi_code"].to_numpy()] = -np.inf
                top_scores = np.take_along_axis(
                    scores, _top_k_indices(scores, k), axis=1
                )
                yield pa.record_batch(
                    {
                        "fund": np.indices(top_scores.shape)[0].ravel(),
                        "merit": top_scores.ravel(),
                    }
                )

        scores = series.mapInArrow(score_batches, "fund bigint, merit double")
        top_scores = top_per_group(scores, ["fund"], [desc("merit")], k).toArrow()
        return top_scores.sort_by("fund")["merit"].to_numpy().reshape(-1, k)

    def score_by_probe_count(funds: np.ndarray, peers: np.ndarray) -> np.ndarray:
        """Return the negated probe count needed to reach each peer that meets the threshold."""
        pivot_ranks = np.argsort(
            _probe_order(funds, pivots.value, len(pivots.value)), axis=1
        )
        probe_ranks = pivot_ranks[:, _probe_order(peers, pivots.value, 1)[:, 0]]
        return np.where(funds @ peers.T >= thresholds, -1.0 - probe_ranks, -np.inf)

    k = min(count, len(sample.value) - 1)
    if k < 1:
        return 0
    thresholds = (
        collect_top_scores(inner_products).min(axis=1, keepdims=True)
        - tolerance
        - 1e-12
    )
    return int(
        np.quantile(-collect_top_scores(score_by_probe_count), recall, method="higher")
    )


def _nearest_neighbours_in_tile(
    funds: pa.Table, peers: pa.Table, count: int, shard_size: int
) -> pa.Table:
    """Return each fund's top ``count`` peers among those assigned to the pivots it probes."""
    if not (len(funds) and len(peers)):
        return pa.table({})
    peers = peers.sort_by("amfi_code")
    codes = funds["amfi_code"].to_numpy()
    peer_codes = peers["amfi_code"].to_numpy()
    probed_pivots = to_matrix(funds["pivots"])
    peer_pivots = peers["pivot"].to_numpy()
    fund_vectors = _normalise_returns(funds["returns"])
    best_scores = np.full((len(funds), count), -np.inf)
    best_codes = np.zeros(best_scores.shape, np.int64)

    def split_into_shards(mask: np.ndarray) -> list[np.ndarray]:
        rows = np.flatnonzero(mask)
        return [
            rows[start : start + shard_size]
            for start in range(0, len(rows), shard_size)
        ]

    for pivot in np.unique(peer_pivots):
        for peer_rows in split_into_shards(peer_pivots == pivot):
            peer_vectors = _normalise_returns(peers["returns"].take(peer_rows))
            for fund_rows in split_into_shards((probed_pivots == pivot).any(axis=1)):
                correlations = fund_vectors[fund_rows] @ peer_vectors.T
                top_indices = _top_k_indices(correlations, count + 1)
                scores = np.clip(
                    np.take_along_axis(correlations, top_indices, axis=1), -1, 1
                )
                candidate_codes = peer_codes[peer_rows][top_indices]
                scores[candidate_codes == codes[fund_rows, None]] = -np.inf
                scores = np.hstack([best_scores[fund_rows], scores])
                candidate_codes = np.hstack([best_codes[fund_rows], candidate_codes])
                best_indices = np.lexsort((candidate_codes, -scores))[:, :count]
                best_scores[fund_rows] = np.take_along_axis(
                    scores, best_indices, axis=1
                )
                best_codes[fund_rows] = np.take_along_axis(
                    candidate_codes, best_indices, axis=1
                )
    fund_indices, ranks = np.nonzero(best_scores != -np.inf)
    return pa.table(
        {
            "amfi_code": codes[fund_indices],
            "peer_code": best_codes[fund_indices, ranks],
            "correlation": best_scores[fund_indices, ranks],
        }
    )


def _normalise_returns(returns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Centre and L2-normalise each series, so that inner products equal correlations."""
    series = np.minimum(to_matrix(returns), np.finfo(float).max)
    deviations = centred(
        series / np.abs(series).max(axis=1, keepdims=True, initial=1.0)
    )
    return deviations / np.linalg.norm(deviations, axis=1, keepdims=True)


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's top ``count`` scores, highest score first."""
    if scores.shape[1] <= count:
        return np.argsort(-scores, axis=1)
    top_indices = np.argpartition(-scores, count, axis=1)[:, :count]
    order = np.argsort(-np.take_along_axis(scores, top_indices, axis=1), axis=1)
    return np.take_along_axis(top_indices, order, axis=1)
