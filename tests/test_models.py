"""Tests for model training, tracking, scoring and explanation, using validation data and brute-force references."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, expr, lit

from tests.comparison import assert_rows, collect_sorted_rows
from tillhouse.ml.composition import find_cheapest_good_recipes, compute_unit_costs
from tillhouse.ml.explanation import get_dependence_data, explain_forest
from tillhouse.ml.oranges import (
    KEY,
    MEASUREMENTS,
    Study,
    publish_scores,
    with_derived_features,
)
from tillhouse.ml.sql_scoring import register_classifier
from tillhouse.ml.trees import Tree, load_trees
from tillhouse.sources.catalog import Database
from tillhouse.sources.tables import load_table

# Boosting starts a Spark job for every level of every tree, so hyperparameter search tests use few trees.
SMALL_SEARCH_SPACE = {
    "n_estimators": (10, 20),
    "max_depth": (4, 6),
    "learning_rate": (0.1, 0.6),
}


def roc_auc(labels, scores):
    ranks = pd.Series(np.asarray(scores)).rank()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.fixture(scope="module")
def samples(medium_tables):
    pdf = pd.read_parquet(f"{medium_tables}/orange_samples.parquet").set_index(KEY)
    return pdf.assign(
        label=(pdf.quality == "Good").astype(int),
        held_out=(pdf.index % 10).isin([7, 8]),
    )


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize(
        "job_run", jobs, indirect=True, ids=lambda job: job.__name__
    )


def held_out_auc(scored_pdf, samples, column="probability"):
    """Assert that every validation sample is scored exactly once and return the validation ROC AUC."""
    assert scored_pdf[KEY].is_unique and scored_pdf[column].between(0, 1).all()
    if "prediction" in scored_pdf:
        assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    validation_pdf = samples[samples.held_out]
    auc = roc_auc(
        validation_pdf.label,
        scored_pdf.set_index(KEY).loc[validation_pdf.index, column],
    )
    if "val_roc_auc" in scored_pdf:
        assert np.allclose(scored_pdf.val_roc_auc, auc)
    return auc


def test_recipe_search_prunes_expensive_candidates_and_keeps_cheapest(
    spark, monkeypatch
):
    class StubClassifier:
        def score(self, df):
            scored_counts.append(df.count())
            return df.withColumn(
                "probability", expr("double(vitamin_c >= 12 OR density > 1)")
            )

    scored_counts = []
    monkeypatch.setattr("tillhouse.ml.composition.SCOUTS_PER_VARIETY", 1)
    # Sample 20 is cheapest after one pass but cannot improve. Sample 21 ends up cheaper; later ones cost far more.
    overrides = {
        "vitamin_c": expr(
            f"double(CASE WHEN {KEY} < 20 THEN 1 WHEN {KEY} = 20 THEN 12 ELSE 20 END)"
        ),
        "enzymes": expr(f"double(CASE WHEN {KEY} <= 20 THEN 1 ELSE 30 END)"),
        "ph": expr(f"double(CASE WHEN {KEY} <= 21 THEN 1 ELSE 40 END)"),
        "chlorides": expr(f"double(CASE WHEN {KEY} <= 21 THEN 1 ELSE 50 END)"),
        "density": expr(f"double(if({KEY} = 21, 2, 1))"),
    }
    columns = (
        dict.fromkeys(MEASUREMENTS, lit(1.0))
        | overrides
        | {"variety": lit(None).cast("string")}
    )
    oranges_df = spark.range(200).toDF(KEY).withColumns(columns)
    prices = dict.fromkeys(["vitamin_c", "enzymes", "ph", "chlorides"], 1.0)
    recipes_df = find_cheapest_good_recipes(oranges_df, StubClassifier(), prices)
    assert_rows(
        recipes_df.select("variety", "from_customer_id", "cost"), [(None, 21, 4.0)]
    )
    assert scored_counts[:2] == [200, 180 * 13] and sum(scored_counts[2:]) <= 6 * 13


def test_unit_cost_is_median_of_valid_quotes(frame):
    quotes = [
        ("ph", "a", 1.0),
        ("ph", "a", 1.0),
        (" PH", "b", 3.0),
        ("ph", "c", -1.0),
        ("ph", "d", math.nan),
    ]
    quotes += [("pectin", "a", 1.0), (None, "a", 1.0), ("density", "a", None)]
    assert compute_unit_costs(
        frame(quotes, "compound string, supplier string, unit_price double")
    ) == {"ph": 2.0}


@pytest.fixture(scope="module")
def study(spark, medium_tables):
    return Study.prepare(
        Database.fresh(spark, "study"),
        load_table(spark, medium_tables, "orange_samples"),
    )


@pytest.fixture(scope="module")
def trainer(study):
    with study.trainer() as model_trainer:
        yield model_trainer


@pytest.fixture(scope="module")
def small_forest(trainer):
    return trainer.train("forest", {"n_estimators": 3, "max_depth": 6})


def test_preprocessor_has_no_data_leakage(trainer, samples):
    assert trainer.preprocessor.means["vitamin_c"] == pytest.approx(
        samples[samples.index % 10 < 7].vitamin_c.mean(), 1e-12
    )
    assert {KEY, "quality", "label", "split"}.isdisjoint(
        trainer.preprocessor.input_types
    )


def test_zero_budget_still_runs_first_candidate(trainer):
    ranges = {"max_depth": (2, 3)}
    assert [
        run.classifier.family
        for run in trainer.compare({"tree": ranges, "forest": ranges}, 0)
    ] == ["tree"]


def test_search_space_is_validated_before_any_run_starts(trainer):
    event_count = trainer.log.events().count()
    with pytest.raises(ValueError, match="max_depth .* up to 30"):
        trainer.search("boosted", {"max_depth": (4, 100)}, trials=5)
    assert trainer.log.events().count() == event_count


def test_training_is_independent_of_partitioning(study, small_forest):
    with replace(
        study, training=study.training.repartition(7)
    ).trainer() as repartitioned_trainer:
        retrained = repartitioned_trainer.train("forest", small_forest.settings)
    scores = [
        run.score(study.validation).select(KEY, "probability")
        for run in (retrained, small_forest)
    ]
    assert_rows(scores[0], collect_sorted_rows(scores[1]))


def test_gold_scores_are_overwritten_and_scoring_requires_all_features(
    study, small_forest, database
):
    for df in (study.training, study.validation):
        gold_df = publish_scores(
            database, small_forest.classifier, {"new": df.drop("label")}, "scores"
        )
    assert gold_df.count() == study.validation.count()
    assert [database.properties(table)["quality"] for table in database.tables()] == [
        "gold"
    ] * 3
    with pytest.raises(ValueError, match="enzymes"):
        small_forest.classifier.score(study.validation.drop("enzymes"))


@pytest.mark.parametrize(
    "family, settings",
    [
        ("logistic", {"steps": 3}),
        ("tree", {}),
        ("forest", {"n_estimators": 3}),
        ("boosted", {"n_estimators": 3}),
        ("network", {"steps": 3, "hidden_layers": (5, 4)}),
    ],
)
def test_sql_scoring_matches_classifier_on_edge_cases(
    spark, awkward_tables, trainer, family, settings
):
    edge_cases_df = with_derived_features(
        load_table(spark, awkward_tables, "orange_samples")
    )
    run = trainer.train(family, settings)
    input_columns = register_classifier(spark, "rating", run.model_path)
    expected = collect_sorted_rows(
        run.classifier.score(edge_cases_df).select(KEY, "probability")
    )
    assert_rows(
        edge_cases_df.selectExpr(KEY, f"rating({', '.join(input_columns)})"), expected
    )


def test_base_value_is_mean_training_score(study, small_forest):
    shap_df = explain_forest(study.validation, KEY, small_forest.model_path)
    mean_score_df = small_forest.score(study.training).agg(avg("probability"))
    assert_rows(
        shap_df.select("base_value").distinct(), collect_sorted_rows(mean_score_df)
    )
    dependence_df = get_dependence_data(shap_df, study.validation, KEY, rank=2)
    assert_rows(
        dependence_df.select(KEY, "value"),
        collect_sorted_rows(
            study.validation.select(KEY, dependence_df.first().feature)
        ),
    )


def test_shapley_values_match_brute_force(spark, small_forest):
    num_features = len(small_forest.classifier.preprocessor.feature_names)
    feature_to_player = np.arange(num_features) % 6
    players = range(6)
    vectors = np.random.default_rng(0).normal(size=(10, num_features))

    def coalition_value(tree, vector, coalition, node=0):
        left = tree.left[node]
        right = tree.right[node]
        feature = tree.feature[node]
        if left < 0:
            return tree.value[node]
        if feature_to_player[feature] in coalition:
            return coalition_value(
                tree,
                vector,
                coalition,
                left if vector[feature] <= tree.threshold[node] else right,
            )
        return (
            sum(
                tree.weight[child] * coalition_value(tree, vector, coalition, child)
                for child in (left, right)
            )
            / tree.weight[node]
        )

    def brute_force_shapley(tree, vector, player):
        coalitions = [
            c for size in players for c in combinations(set(players) - {player}, size)
        ]
        gains = [
            coalition_value(tree, vector, {*c, player})
            - coalition_value(tree, vector, c)
            for c in coalitions
        ]
        return (
            sum(gain / math.comb(5, len(c)) for gain, c in zip(gains, coalitions)) / 6
        )

    for tree in load_trees(spark, small_forest.model_path):
        expected = [
            [brute_force_shapley(tree, vector, player) for vector in vectors]
            for player in players
        ]
        assert np.allclose(
            tree.shapley_values(vectors, feature_to_player),
            expected,
            rtol=0,
            atol=1e-12,
        )


def test_large_batch_reuses_lookups_without_changing_shapley_values(
    spark, small_forest, monkeypatch
):
    def spy_leaf_values(tree, leaf, off_path_masks, cover_fractions):
        input_sizes.append(len(off_path_masks))
        return original_leaf_values(tree, leaf, off_path_masks, cover_fractions)

    num_features = len(small_forest.classifier.preprocessor.feature_names)
    feature_to_player = np.arange(num_features) % 9
    vectors = np.random.default_rng(0).normal(size=(20_000, num_features))
    input_sizes = []
    original_leaf_values = Tree._leaf_values
    monkeypatch.setattr(Tree, "_leaf_values", spy_leaf_values)
    for tree in load_trees(spark, small_forest.model_path):
        actual = tree.shapley_values(vectors, feature_to_player)
        expected = np.hstack(
            [
                tree.shapley_values(batch, feature_to_player)
                for batch in np.split(vectors[:200], 20)
            ]
        )
        assert np.allclose(actual[:, :200], expected, rtol=0, atol=1e-12)
        assert np.allclose(
            tree.value[0] + actual.sum(axis=0),
            tree.predict(vectors),
            rtol=0,
            atol=1e-12,
        )
    assert max(input_sizes) <= len(vectors) / 8
