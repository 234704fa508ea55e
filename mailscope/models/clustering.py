"""A k-means wrapper that handles the degenerate inputs on which Spark's ``KMeans`` fails."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEED = 1


class Clusters(NamedTuple):
    """Cluster centres, and a function that adds the nearest centre's index as ``prediction``."""

    centres: list[np.ndarray]
    assign: Callable[[DataFrame], DataFrame]


def k_means(points: DataFrame, k: int, **options: object) -> Clusters:
    """Fit at most ``k`` clusters to the ``features`` vectors, passing ``options`` to ``KMeans``."""
    distinct_sample = points.select("features").distinct().take(2)
    if len(distinct_sample) < 2:
        centres = [row.features.toArray() for row in distinct_sample]
        return Clusters(centres, lambda df: df.withColumn("prediction", F.lit(0)))
    model = KMeans(k=k, seed=_SEED, **options).fit(points)
    return Clusters(model.clusterCenters(), model.transform)
