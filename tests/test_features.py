"""Tests for feature tables, dataset splits, preprocessing, quantiles and metrics."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.comparison import assert_rows, collect_sorted_rows
from tillhouse.ml.oranges import MEASUREMENTS, with_clean_measurements
from tillhouse.plans import features
from tillhouse.sources.tables import load_table


def test_dataset_split_is_uncorrelated_with_id_and_quality(spark, medium_tables):
    split_pdf = features.dataset_split(spark, medium_tables).toPandas()
    for covariate in (
        split_pdf.customer_id,
        split_pdf.customer_id % 10,
        split_pdf.quality == "Good",
    ):
        assert abs(np.corrcoef(split_pdf.split == "train", covariate)[0, 1]) < 0.05


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_quantiles_are_within_rank_error_bounds(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    groups = {}
    for sample in with_clean_measurements(
        load_table(spark, data_dir, "orange_samples")
    ).collect():
        for name in (name for name in MEASUREMENTS if sample[name] is not None):
            groups.setdefault((name, sample.quality), []).append(sample[name])
    estimates = collect_sorted_rows(features.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(groups)
    for name, quality, percentile, count, estimate in estimates:
        values = sorted(groups[name, quality])
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.001) * count - 1


def test_stored_training_set_includes_all_samples_and_excludes_key(
    spark, small_tables, database
):
    result_df = features.training_set_lookup(spark, small_tables, database).drop(
        "customer_id", "found"
    )
    stored_df = database.read("training_set")
    assert {"customer_id", "quality"}.isdisjoint(stored_df.columns)
    assert_rows(stored_df.select(result_df.columns), collect_sorted_rows(result_df))
    assert database.properties("training_set")["categorical"] == "variety"
