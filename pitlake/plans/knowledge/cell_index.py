"""A persisted inverted file (IVF) index that clusters vectors into cells."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame

from pitlake.functions.vectors import to_list_array, to_matrix
from pitlake.lakehouse import Lakehouse
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.vector_cells import (
    probe_nearest_cells,
    train_centroids,
    assign_cells,
)
from pitlake.operators.vector_search import (
    VectorSearch,
    knn_search,
    knn_search_by_group,
    limit_duplicate_vectors,
)
from pitlake.session import materialize
from pitlake.sources.tables import CommitMarker


class CellIndex:
    """Stores vectors by cell along with the cell centroids, so each query only needs to probe a few cells."""

    def __init__(self, lake: Lakehouse, name: str) -> None:
        self.centres = lake.table(f"index.{name}_centres")
        self.vectors = lake.table(f"index.{name}_vectors")

    def build(self, vectors: DataFrame, num_cells: int) -> DataFrame:
        """Rebuild the index and return the stored vectors with their ``cell_id`` and ``distance`` to the centroid."""
        routing_centroids, centroids = train_centroids(vectors, num_cells)
        centroid_table = pa.table(
            {
                "cell_id": pa.array(range(len(centroids)), pa.int32()),
                "centre": to_list_array(centroids),
            }
        )
        marker = CommitMarker(
            "build",
            max(self.centres.pointer.number, self.vectors.pointer.marks.get("build", 0))
            + 1,
        )
        self.centres.replace(
            vectors.sparkSession.createDataFrame(centroid_table).coalesce(1), marker
        )
        # Rebalancing co-locates each cell's vectors, but splits skewed cells that are too large for one task.
        clustered = (
            assign_cells(vectors, routing_centroids, centroids)
            .hint("rebalance", "cell_id")
            .sortWithinPartitions("cell_id")
        )
        return self.vectors.replace(clustered, marker).read()

    def search(
        self, queries: DataFrame, config: VectorSearch, visited_cells: int = 8
    ) -> DataFrame:
        """Return each query's nearest neighbours and their ``cell_id``, probing the cells with the closest centroids.

        ``queries`` must contain the configured search keys and an ``embedding`` column. The index is not modified.
        If a build failed between writing the centroids and the vectors, searches raise until the index is rebuilt.
        """
        if visited_cells < 1:
            raise ValueError("A query must visit at least one cell")
        if self.centres.pointer.marks != self.vectors.pointer.marks:
            raise RuntimeError(
                "The centres and the vectors come from different builds; build the index again"
            )
        config = replace(config, details=["cell_id"])
        centroids = self.centres.read().toArrow().sort_by("cell_id")["centre"]
        if not len(centroids):
            return knn_search(queries, self.vectors.read(), config)
        probes = probe_nearest_cells(queries, to_matrix(centroids), visited_cells)
        probed_vectors = self.vectors.read().join(
            materialize_join_side(probes.select("cell_id").distinct()),
            "cell_id",
            "left_semi",
        )
        candidates = materialize(limit_duplicate_vectors(probed_vectors, [], config))
        return knn_search_by_group(probes, candidates, ["cell_id"], config)
