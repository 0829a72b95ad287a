"""Test that wide feature tables can be built without window functions and stored compactly."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from shelfcast.models.design import DesignMatrixBuilder
from shelfcast.operators.features import STANDARD, build_feature_table
from shelfcast.plans.tables import load_history_panel
from tests.helpers import assert_same_rows


def get_compression_codecs(table_dir: Path) -> set[str]:
    footers = (pq.read_metadata(path) for path in table_dir.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_packed_features_match_windowed_features(spark, sample_dir, tight_limits):
    panel = load_history_panel(spark, sample_dir)
    packed_df = build_feature_table(panel.packed())
    windowed_df = build_feature_table(panel.series_rows())
    assert packed_df.dtypes == windowed_df.dtypes
    assert_same_rows(packed_df, windowed_df)


def test_windows_with_same_values_have_identical_statistics():
    values = np.tile([3.0, 0, 7, 1, 0, 0, 12, 5, 2, 9, 4], 20)
    matrix = DesignMatrixBuilder(STANDARD.intervals, STANDARD.rolling[-8:]).matrix(
        np.arange(220), values
    )
    assert len(np.unique(matrix[10:], axis=0)) == 1
