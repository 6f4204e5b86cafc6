"""Linear least squares from sums, using partial aggregation to scale to any group size."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf


def ridge_fit(features: Sequence[Column], target: Column, penalty: Column) -> Column:
    """Return an aggregate expression for the array of ridge regression weights.

    The weights minimize squared error + penalty * squared L2 norm. The UDF receives one row of
    sums per group and solves the normal equations in batches.
    """
    n_features = len(features)

    @arrow_udf("array<double>")
    def solve(products: pa.Array, moments: pa.Array, penalties: pa.Array) -> pa.Array:
        n_groups, (rows, columns) = len(products), np.triu_indices(n_features)
        upper = products.flatten().to_numpy().reshape(n_groups, len(rows))
        gram = np.empty((n_groups, n_features, n_features))
        gram[:, rows, columns] = gram[:, columns, rows] = upper
        gram += penalties.to_numpy()[:, None, None] * np.eye(n_features)
        weights = np.linalg.solve(
            gram, moments.flatten().to_numpy().reshape(n_groups, n_features, 1)
        )
        return pa.ListArray.from_arrays(
            n_features * np.arange(n_groups + 1), weights.ravel()
        )

    products = [F.sum(a * b) for a, b in combinations_with_replacement(features, 2)]
    moments = [F.sum(feature * target) for feature in features]
    return solve(array(*products), array(*moments), penalty.cast("double"))
