"""Connected components by iterative graph contraction.

Each task runs union-find on its edges and assigns a local root to every node. Nodes shared by
several tasks produce edges between their roots, forming the next, smaller graph. Edges are
partitioned by their higher endpoint in a new pseudo-random order, so every node merges at least
with its lowest neighbour. The graph shrinks by a constant fraction per iteration, so even a path
takes O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize, stored_step

LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its component ``root``, given undirected edges as two non-null string columns.

    Nodes share a root if and only if they are connected. The root is an arbitrary member of the component.
    """
    levels = [_contract(_with_node_order(links.toDF("a", "b"), seed=0))]
    while True:
        root_edges = levels[-1].select("root", F.explode("other_roots")).toDF("a", "b")
        n_edges = root_edges.count()
        if not n_edges:
            break
        # Range partitioning on both endpoints colocates a node's edges but can still split a high-degree node.
        partitioned_edges = _with_node_order(
            root_edges.distinct(), seed=len(levels)
        ).repartitionByRange(
            math.ceil(n_edges / LINKS_PER_TASK),
            F.greatest("order_a", "order_b"),
            F.least("order_a", "order_b"),
        )
        levels.append(_contract(partitioned_edges))

    parents = [level.select("node", "root") for level in levels]
    roots = parents.pop()
    for level in reversed(parents):
        joined = lookup_join(level, roots.toDF("root", "final"), ["root"], "left")
        roots = joined.select("node", F.coalesce("final", "root").alias("root"))
    return roots


def _with_node_order(links: DataFrame, seed: int) -> DataFrame:
    return links.withColumns(
        {f"order_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )


@stored_step
def _contract(links: DataFrame) -> DataFrame:
    """Contract edges in blocks, returning each ``node``, its ``root`` in one block and its ``other_roots``."""
    block_size = LINKS_PER_TASK

    def union_find(block):
        """Index nodes by hash order, then attach higher roots to lower ones until no edge spans two components."""
        endpoints = pc.dictionary_encode(
            pa.chunked_array(block["a"].chunks + block["b"].chunks).combine_chunks()
        )
        codes = endpoints.indices.to_numpy()
        n_nodes = len(endpoints.dictionary)
        sort_keys = np.empty(n_nodes, np.int64)
        sort_keys[codes] = np.concatenate(
            [block["order_a"].to_numpy(), block["order_b"].to_numpy()]
        )
        sorted_indices = np.argsort(sort_keys)
        a, b = np.argsort(sorted_indices)[codes].reshape(2, -1)
        root = np.arange(n_nodes)
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[a] != root[b]
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
        nodes = endpoints.dictionary.take(sorted_indices)
        return pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])

    def contract_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_size:
                yield union_find(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield union_find(pa.Table.from_batches(buffer))

    # Materialize first: blocks depend on row order, which can change when a task is retried.
    local_roots = materialize(
        links.mapInArrow(contract_partition, "node string, root string")
    )
    # With one root per block, even a high-degree node's set is a million times smaller than the graph.
    other_roots = F.array_remove(F.collect_set("root"), F.min("root"))
    return materialize(
        local_roots.groupBy("node").agg(
            F.min("root").alias("root"), other_roots.alias("other_roots")
        )
    )
