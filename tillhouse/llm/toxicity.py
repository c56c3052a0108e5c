"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Features use fixed word lists and a lexicon learned from the labels. Training features are computed out of fold: each
fold uses the lexicon learned from the other folds, so the features behave as they will on unseen text. One fold is
also held out from classifier training and used for calibration.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.batches import to_utf8_bytes, with_computed_columns
from tillhouse.llm.toxicity_features import dense_features, distinct_terms
from tillhouse.operators.columns import column
from tillhouse.workspace import materialize

NUM_FOLDS = 4
CALIBRATION_FOLD = 0
MIN_EVIDENCE = 4.0
MIN_ODDS_RATIO = 8.0
# Isotonic regression has flat regions. Blending in the uncalibrated score at this weight preserves the ranking there.
TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Scores default to ``base_rate`` without ``trees`` and are raw without ``calibration``."""

    lexicon: Mapping[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_features(df: DataFrame, lexicon: Mapping[str, float]) -> DataFrame:
    features_df = with_computed_columns(
        df, "features array<double>", partial(dense_features, lexicon), col("text")
    )
    return features_df.withColumn("features", array_to_vector(col("features"))).drop(
        "text"
    )


def _with_uncalibrated_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "uncalibrated", vector_to_array(col("probability"))[1]
    )


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the base rate, or null if below the thresholds."""
    rate = try_divide(n_toxic, n_toxic + n_clean)
    ratio = n_toxic * log(rate / base_rate) + coalesce(
        n_clean * log((1 - rate) / (1 - base_rate)), lit(0.0)
    )
    is_overrepresented = (n_toxic > 1) & (
        n_toxic * (1 - base_rate) >= MIN_ODDS_RATIO * n_clean * base_rate
    )
    return when(is_overrepresented & (ratio >= MIN_EVIDENCE), ratio)


def _learn_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    terms_df = with_computed_columns(
        examples, "terms array<string>", distinct_terms, col("text")
    )
    exploded_df = terms_df.select("fold", "label", explode("terms").alias("term"))

    def score_out_of_fold(fold: int) -> Column:
        n_toxic, n_clean = (
            count_if((col("fold") != fold) & (col("label") == label))
            for label in (1, 0)
        )
        return _log_likelihood_ratio(n_toxic, n_clean, base_rate)

    scored_df = exploded_df.groupBy("term").agg(
        array(*map(score_out_of_fold, range(NUM_FOLDS + 1))).alias("evidence")
    )
    max_evidence = array_max("evidence")
    top_terms = (
        scored_df.filter(max_evidence.isNotNull())
        .orderBy(max_evidence.desc(), "term")
        .take(max_terms)
    )
    return [
        {term: evidence[fold] for term, evidence in top_terms if evidence[fold]}
        for fold in range(NUM_FOLDS + 1)
    ]


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample examples and assign folds. Labels are sampled first so the corpus is scanned but not shuffled."""
    valid_df = (
        labels.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    sample_df = valid_df.orderBy(xxhash64("key"), "key").limit(max_examples)
    by_key_df = (
        texts.join(broadcast(sample_df), "key")
        .groupBy("key", "label")
        .agg(F.max("text").alias("text"))
    )
    by_text_df = (
        by_key_df.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("example", xxhash64("text"))
    )
    return materialize(
        by_text_df.withColumn("fold", pmod("example", lit(NUM_FOLDS))), "examples"
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 40,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` labelled documents, with a lexicon of at most ``max_terms`` entries.

    Labels other than 0 and 1, null IDs and labels with no matching document are ignored. Examples are deduplicated by
    ID and by text, and count as toxic if any of their labels is toxic. If the training folds lack either class, the
    model predicts the smoothed base rate for every text. If the calibration fold does, calibration is skipped.
    """
    examples_df = _sample_examples(
        documents.select(column(key).alias("key"), to_utf8_bytes(text).alias("text")),
        labels.select(
            column(key).alias("key"), column(label).try_cast("double").alias("label")
        ),
        max_examples,
    )
    is_holdout = col("fold") == CALIBRATION_FOLD
    counts = {
        (split, label): n
        for split, label, n in examples_df.groupBy(is_holdout, "label")
        .count()
        .collect()
    }
    base_rate = (counts.get((False, 1), 0) + counts.get((True, 1), 0) + 1) / (
        sum(counts.values()) + 2
    )
    if (False, 0) not in counts or (False, 1) not in counts:
        return ToxicityModel({}, base_rate)

    *lexicons, lexicon = _learn_lexicons(examples_df, base_rate, max_terms)
    fold_dfs = [
        _with_features(examples_df.filter(col("fold") == fold), lexicons[fold])
        for fold in range(NUM_FOLDS)
    ]
    # The features are only a few megabytes. A single sorted partition makes training deterministic on any cluster.
    features_df = (
        materialize(reduce(DataFrame.union, fold_dfs), "features")
        .coalesce(1)
        .sortWithinPartitions("example")
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    )
    model = gbt.fit(features_df.filter(~is_holdout))
    if (True, 0) not in counts or (True, 1) not in counts:
        return ToxicityModel(lexicon, base_rate, model)
    isotonic = IsotonicRegression(
        featuresCol="uncalibrated", predictionCol="calibrated"
    )
    return ToxicityModel(
        lexicon,
        base_rate,
        model,
        isotonic.fit(_with_uncalibrated_score(features_df.filter(is_holdout), model)),
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with the probability (0 to 1) that the text as a whole is toxic.

    Only the text column is used, and null text is scored as an empty string. Rows are scored independently, so
    identical texts get identical scores, duplicate rows are preserved and empty input produces empty output.
    """
    if model.trees is None:
        return documents.withColumn("score", lit(model.base_rate))
    nested_df = documents.select(
        struct("*").alias("row"), to_utf8_bytes(text).alias("text")
    )
    scored_df = _with_uncalibrated_score(
        _with_features(nested_df, model.lexicon), model.trees
    )
    score = col("uncalibrated")
    if model.calibration is not None:
        scored_df = model.calibration.transform(scored_df)
        score = (1 - TIE_BREAK) * col("calibrated") + TIE_BREAK * score
    return scored_df.select(col("row").withField("score", score).alias("row")).select(
        "row.*"
    )
