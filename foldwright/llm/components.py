"""Union-find over a DataFrame of edges, implemented with joins and aggregations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

from foldwright.llm.stored import ScratchSpace, MaterializedTable

_JUMPS_PER_PASS = 3


@dataclass(frozen=True)
class ConnectedComponents:
    """Disjoint sets of integer nodes, each identified by its smallest node.

    ``roots`` has a (node, root) row for every node that is not the smallest in its set.
    """

    scratch: ScratchSpace
    roots: MaterializedTable | None = None

    def find(
        self, df: DataFrame, node_col: str = "node", output_col: str = "component"
    ) -> DataFrame:
        """Add the component ID of each row's node. An isolated node is its own component."""
        if self.roots is None:
            return df.withColumn(output_col, col(node_col))
        joined_df, match = self.roots.lookup(df, {"node": node_col})
        other_cols = [name for name in df.columns if name != output_col]
        return joined_df.select(
            *other_cols, coalesce(match["root"], node_col).alias(output_col)
        )

    def union(self, edges_df: DataFrame) -> ConnectedComponents:
        """Merge the components of each edge's ``left`` and ``right`` nodes.

        Each pass attaches every root to its smallest adjacent root, compresses paths and drops edges within a
        component. Every component with a remaining edge merges within two passes, so the number of passes is
        logarithmic, and no task ever holds an entire component.
        """
        forests = [self.roots] if self.roots else []
        pending_edges = self.scratch.store(
            edges_df.select("left", "right").filter("left != right")
        )
        if self.roots and pending_edges.rows:
            pending_edges = self._between_sets(pending_edges)
        while pending_edges.rows:
            by_larger_node = pending_edges.frame.groupBy(
                greatest("left", "right").alias("node")
            )
            forests.append(
                self._compressed(
                    by_larger_node.agg(F.min(least("left", "right")).alias("root"))
                )
            )
            pending_edges = ConnectedComponents(
                self.scratch, forests[-1]
            )._between_sets(pending_edges)
        if len(forests) < 2:
            return ConnectedComponents(self.scratch, *forests)
        roots_df = forests[0].frame.select("node", "root")
        for forest in forests[1:]:
            roots_df = ConnectedComponents(self.scratch, forest).find(
                roots_df, "root", "root"
            )
            roots_df = roots_df.union(forest.frame.select("node", "root"))
        return ConnectedComponents(self.scratch, self.scratch.store(roots_df))

    def _between_sets(self, edges: MaterializedTable) -> MaterializedTable:
        root_edges_df = self.find(
            self.find(edges.frame, "left", "left"), "right", "right"
        )
        return self.scratch.store(root_edges_df.filter("left != right"))

    def _compressed(self, parents_df: DataFrame) -> MaterializedTable:
        """Compress paths by pointer jumping until every node in the forest points directly to its root."""
        forest = self.scratch.store(parents_df, moved=lit(1))
        while forest.totals["moved"]:
            ancestors = ConnectedComponents(self.scratch, forest)
            pointers_df = forest.frame
            for _ in range(_JUMPS_PER_PASS):
                pointers_df = ancestors.find(
                    pointers_df.select("node", col("root").alias("below")),
                    "below",
                    "root",
                )
            forest = self.scratch.store(pointers_df, moved=expr("int(root != below)"))
        return forest
