"""Graph algorithms using joins and aggregations, without adjacency lists or neighbour pairs."""

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from paytally.operators import joins
from paytally.session import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) to the minimum node of its connected component (``low``).

    Edges must be distinct with ``high > low``. A component's minimum never appears as ``high``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path of length n converges in
    O(log n) iterations.
    """
    while True:
        edges = materialize_as_table(edges)
        nodes = materialize(_aggregate_neighbourhoods(edges))
        if nodes.where("least < node AND degree > 1").isEmpty():
            return edges
        star_edges = (
            _with_min_neighbour(edges, nodes, "low")
            .selectExpr("high", "least AS low")
            .distinct()
        )
        edges = (
            _with_min_neighbour(
                star_edges, _aggregate_neighbourhoods(star_edges), "high"
            )
            .selectExpr("if(low = least, high, low) AS high", "least AS low")
            .distinct()
        )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among the node and its neighbours."""
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )


def _with_min_neighbour(edges: DataFrame, nodes: DataFrame, node_col: str) -> DataFrame:
    return joins.attach(
        edges, nodes.withColumnRenamed("node", node_col), node_col, "degree"
    )


def with_degree(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``<node_col>_degree``, the degree of each edge's endpoint in ``node_col``."""
    degrees = edges.groupBy(node_col).agg(count("*").alias(f"{node_col}_degree"))
    return joins.attach(edges, degrees, node_col, f"{node_col}_degree")


@dataclass(frozen=True)
class BipartiteGraph:
    """A bipartite graph stored as distinct edges with ``with_degree`` columns for both endpoints.

    Edges are shuffled and sorted at most once per direction and persisted on the executors until
    ``close``. Materialize them first so that a lost partition is cheap to recompute.
    """

    links: DataFrame
    _by_sender: dict[str, DataFrame] = field(default_factory=dict)

    def send(
        self,
        values: DataFrame,
        src_col: str,
        dst_col: str,
        *aggregates: Column,
        few: bool = False,
    ) -> DataFrame:
        """Send source node values along the edges and aggregate them per destination node.

        Both ``values`` and the result have one row per node, including its degree. Edges of
        high-degree nodes are salted, with the value replicated to each salt bucket. Set ``few`` to
        broadcast ``values`` and avoid shuffling the edges, only after checking it is small enough.
        """
        degree_col = f"{src_col}_degree"
        if few:
            messages = self.links.join(broadcast(values.drop(degree_col)), src_col)
        else:
            n_salts = f"({degree_col} div {joins.HOT_KEY_ROWS} + 1)"
            salted_edges = self._arranged(
                src_col, expr(f"pmod(xxhash64({dst_col}), {n_salts})")
            )
            replicated = values.withColumn(
                "_part", expr(f"explode(sequence(0L, {n_salts} - 1))")
            )
            messages = salted_edges.join(
                replicated.drop(degree_col), [src_col, "_part"]
            )
        return messages.groupBy(dst_col, f"{dst_col}_degree").agg(*aggregates)

    def close(self) -> None:
        """Unpersist the cached edges."""
        while self._by_sender:
            self._by_sender.popitem()[1].unpersist()

    def _arranged(self, src_col: str, salt: Column) -> DataFrame:
        if src_col not in self._by_sender:
            n_partitions = int(
                self.links.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            self._by_sender[src_col] = (
                self.links.withColumn("_part", salt)
                .repartition(n_partitions, src_col, "_part")
                .sortWithinPartitions(src_col, "_part")
                .persist(StorageLevel.DISK_ONLY)
            )
        return self._by_sender[src_col]
