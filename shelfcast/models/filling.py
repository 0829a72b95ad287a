"""Mean imputation of undefined features, computed without materialising the features."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode, size, try_divide
from pyspark.sql.types import IntegralType

from shelfcast.models.arrow import Batches, to_vectors
from shelfcast.models.design import DesignMatrixBuilder, iter_design_matrices
from shelfcast.operators.features import FeatureSet, unfilled_vector, with_features
from shelfcast.operators.series import PackedSeries


def with_mean_imputation(panel: PackedSeries, features: FeatureSet) -> FeatureSet:
    """Return `features` with each fill value set to the panel-wide mean, or 0 if there is none.

    As in `fill_mean`, the mean of an integer lag feature is truncated toward zero.
    """
    time_col = panel.layout.time
    value_col = panel.layout.value
    names = features.names
    builder = DesignMatrixBuilder(features.intervals, names, [math.nan] * len(names))

    def compute_partial_sums(batches: Batches) -> Batches:
        totals = np.zeros(len(names))
        counts = np.zeros(len(names), int)
        for batch in batches:
            series = to_vectors(batch[time_col], pa.int32()), to_vectors(
                batch[value_col], pa.float64()
            )
            for *_, matrix in iter_design_matrices(builder, [{}] * len(batch), *series):
                totals += np.nansum(matrix, axis=0)
                counts += np.count_nonzero(~np.isnan(matrix), axis=0)
        yield pa.record_batch(
            {"place": np.arange(len(names)), "total": totals, "n": counts}
        )

    non_empty_df = panel.ordinary.filter(size(time_col) > 0)
    sums_df = non_empty_df.mapInArrow(
        compute_partial_sums, "place bigint, total double, n bigint"
    )
    if panel.crowded is not None:
        oversized_df = with_features(panel.unpack(), features).crowded
        non_null_df = oversized_df.select(
            posexplode(unfilled_vector(features)), lit(1)
        ).dropna()
        sums_df = sums_df.union(non_null_df)
    means_by_index = dict(
        sums_df.groupBy("place").agg(try_divide(F.sum("total"), F.sum("n"))).collect()
    )

    value_type = panel.ordinary.schema[value_col].dataType.elementType
    integer_lags = features.lags if isinstance(value_type, IntegralType) else ()
    means = {name: means_by_index.get(index) or 0.0 for index, name in enumerate(names)}
    means |= {
        name: float(math.trunc(means[name])) for name in names if name in integer_lags
    }
    return replace(features, fills=tuple(means.values()))
