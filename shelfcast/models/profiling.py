"""Profile each feature against the target across all series."""

import math
from collections.abc import Iterable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from shelfcast.layout import HORIZON
from shelfcast.models.arrow import Batches
from shelfcast.models.feature_rows import FeatureRows, map_feature_rows
from shelfcast.models.linear import Examples, Moments
from shelfcast.operators.features import STANDARD, UNDEFINED, FeatureSet, feature_names
from shelfcast.operators.series import PackedSeries, SeriesRows

_MEASURES = ("n", "gaps", "x", "y", "xx", "yy", "xy")


def profile_features(
    rows: PackedSeries | SeriesRows, features: FeatureSet = STANDARD
) -> DataFrame:
    """Compute each feature's undefined count, mean and correlation with the target.

    Each partition is reduced to one row per feature, holding the means and covariances of the
    feature `x` and the target `y`. The final aggregation adds the between-partition covariances.
    """
    unfilled_features = replace(features, fills=(math.nan,) * len(features.names))
    schema = ", ".join(["place bigint", *(f"{name} double" for name in _MEASURES)])
    partials_df = map_feature_rows(
        rows, unfilled_features, _summarise_partition, schema
    )
    n = col("n")
    window = Window.partitionBy("place")
    global_means = {
        v: F.sum(n * col(v)).over(window) / F.sum(n).over(window) for v in "xy"
    }
    partials_df = partials_df.withColumns(
        {f"off_{v}": col(v) - mean for v, mean in global_means.items()}
    )

    def comoment(a: str, b: str) -> Column:
        return F.sum(n * (col(a + b) + col(f"off_{a}") * col(f"off_{b}")))

    def centred_norm(v: str) -> Column:
        return when((F.max(v + v) > 0) | (F.min(v) < F.max(v)), sqrt(comoment(v, v)))

    profile_df = partials_df.groupBy("place").agg(
        F.sum(col("gaps").cast("long")).alias("n_undefined"),
        (F.sum(n * col("x")) / F.sum(n)).alias("mean_value"),
        try_divide(comoment("x", "y"), centred_norm("x") * centred_norm("y")).alias(
            "correlation"
        ),
    )
    names_df = feature_names(partials_df.sparkSession, features)
    return (
        names_df.join(profile_df, "place", "left")
        .drop("place")
        .fillna({"n_undefined": 0})
    )


def _summarise_partition(task: Iterable[FeatureRows]) -> Batches:
    merged, n_undefined = None, 0.0
    for rows in task:
        if (labelled := rows.rows_after >= HORIZON).any():
            x = rows.x.T.compress(labelled, axis=1).T
            y = rows.y[labelled]
            nan_mask = np.isnan(x)
            x[nan_mask] = UNDEFINED
            moments = Moments.of(Examples(x, y, np.ones(len(y))))
            merged = moments if merged is None else merged.merge(moments)
            n_undefined = n_undefined + nan_mask.sum(axis=0)
    if merged is not None:
        n, means, covariance = merged
        variances = np.diag(covariance)
        measures = (
            n,
            n_undefined,
            means[:-1],
            means[-1],
            variances[:-1],
            variances[-1],
            covariance[-1, :-1],
        )
        columns = dict(zip(_MEASURES, np.array(np.broadcast_arrays(*measures))))
        yield pa.record_batch({"place": np.arange(len(n_undefined)), **columns})
