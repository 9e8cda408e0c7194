"""Cluster contracts by liquidity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.models.features import log_magnitude, with_features
from tickloom.operators.bars import minute_bars
from tickloom.operators.sketches import compute_exact_medians
from tickloom.storage import truncate_lineage

_PROFILE_FEATURES = ("tick_rate", "trade_size", "relative_spread")


def build_liquidity_profiles(ticks: DataFrame) -> DataFrame:
    """Compute log-scaled ticks per bar, median lots and spread in bps for each contract with a non-zero price."""
    bars = minute_bars(ticks, spreads="sum(abs(spread))", prices="sum(abs(price))")
    spread_bps = "10000 * try_divide(sum(spreads), sum(prices))"
    contract_stats = bars.groupBy("contract_id").agg(
        *aliased_columns(
            tick_rate="ln(sum(tick_cnt) / count(*))",
            relative_spread=log_magnitude(spread_bps),
            prices="sum(prices)",
        )
    )
    size_counts = ticks.groupBy(
        "contract_id", *aliased_columns(value="abs(double(volume_lots))")
    ).agg(*aliased_columns(cnt="count(*)"))
    medians = compute_exact_medians(truncate_lineage(size_counts), ["contract_id"])
    trade_sizes = project(
        medians,
        "contract_id",
        trade_size=log_magnitude("(lower_median + upper_median) / 2"),
    )
    return (
        contract_stats.filter("prices > 0")
        .join(trade_sizes, "contract_id")
        .select("contract_id", *_PROFILE_FEATURES)
    )


def cluster_by_liquidity(
    ticks: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Run k-means on standardized liquidity features and return each contract's profile with its ``cluster_id``."""
    profiles = truncate_lineage(build_liquidity_profiles(ticks))
    if len(profiles.select(*_PROFILE_FEATURES).distinct().take(2)) < 2:
        return extend(profiles, cluster_id="0")
    vectors = with_features(profiles, _PROFILE_FEATURES)
    scaled = (
        StandardScaler(inputCol="features", outputCol="point", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="cluster_id",
        k=num_clusters,
        seed=seed,
        maxIter=40,
        tol=1e-3,
    )
    return (
        kmeans.fit(scaled)
        .transform(scaled)
        .select("contract_id", *_PROFILE_FEATURES, "cluster_id")
    )
