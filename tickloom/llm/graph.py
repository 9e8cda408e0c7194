"""Connected components of large graphs whose components are mostly small."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.columns import project
from tickloom.llm import census
from tickloom.operators.components import connected_components


def compute_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on a materialized table of edges ``(a, b)``.

    Each bucket of edges is first contracted into stars in memory, which avoids most of the distributed iterations.
    """
    bucket_cnt = max(math.ceil(edges.count() / census.get_records_per_bucket(edges)), 1)
    buckets = project(
        edges, "a", "b", bucket=f"pmod(xxhash64(a, b), {bucket_cnt})"
    ).groupBy("bucket")
    return connected_components(
        buckets.applyInArrow(_contract_to_stars, "a long, b long")
    )


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Link each root to its smallest adjacent root and compress paths until no edge connects two roots."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.table({"a": nodes, "b": nodes[parent]})
