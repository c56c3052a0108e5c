"""Search for the lowest-cost orange composition that a model still classifies as good."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    greatest,
    inline,
    lit,
    lower,
    median,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    trim,
    when,
)

from tillhouse.functions.numbers import finite
from tillhouse.functions.sharing import with_shared_column
from tillhouse.ml.models import Classifier
from tillhouse.ml.oranges import (
    KEY,
    MEASUREMENTS,
    with_clean_measurements,
    with_derived_features,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import materialize

FLOOR_QUANTILE = 0.01
SCOUTS_PER_VARIETY = 50


def compute_unit_costs(quotes: DataFrame) -> dict[str, float]:
    """Return the median quoted price per compound, ignoring case and surrounding spaces in compound names.

    Quotes are deduplicated first. Null, non-finite and negative prices are ignored.
    """
    compound = lower(trim("compound")).alias("compound")
    valid_quotes = quotes.filter(
        compound.isin(*MEASUREMENTS) & (finite(col("unit_price")) >= 0)
    )
    per_compound = (
        valid_quotes.select(compound, "supplier", "unit_price")
        .distinct()
        .groupBy("compound")
    )
    return dict(sorted(per_compound.agg(median("unit_price")).collect()))


def _prune_candidates(
    recipes: DataFrame,
    optimized: DataFrame,
    unit_costs: Mapping[str, float],
    floors: Mapping[str, float],
    passes: int,
) -> DataFrame:
    """Drop recipes that cannot match the cheapest ``optimized`` recipe of their variety within ``passes`` passes.

    The bound assumes the best case, in which each pass reduces one more compound to its floor.
    """
    savings = [
        greatest(col(name) - floors[name], lit(0.0)) * max(price, 0)
        for name, price in unit_costs.items()
    ]
    top_savings = F.slice(sort_array(array(*savings), asc=False), 1, passes)
    tolerance = 1e-9 * sum(
        F.abs(col(name) * price) for name, price in unit_costs.items()
    )
    max_savings = aggregate(
        top_savings, tolerance, lambda total, saving: total + saving
    )
    best_costs = optimized.groupBy(col("variety").alias("_variety")).agg(
        F.min("cost").alias("_best")
    )
    exceeds_bound = col("variety").eqNullSafe(col("_variety")) & (
        col("cost") > col("_best") + max_savings
    )
    return recipes.join(broadcast(best_costs), exceeds_bound, "left_anti")


def find_cheapest_good_recipes(
    samples: DataFrame,
    classifier: Classifier,
    unit_costs: Mapping[str, float],
    min_probability: float = 0.7,
    step_sizes: Sequence[float] = (1.0, 0.5, 0.25),
    passes: int = 3,
) -> DataFrame:
    """Return the cheapest recipe found per variety whose probability of being good is at least ``min_probability``.

    Each fully measured sample that meets the threshold seeds its own greedy search. A pass tries reducing each priced
    compound by each of ``step_sizes``, given as fractions of the distance to a floor, and keeps the cheapest variant
    that still meets the threshold. The floor is the compound's first percentile, since the model would be extrapolating
    below it. The result is a local optimum that never costs more than the cheapest seed sample.

    After the first pass, the cheapest few recipes per variety run their remaining passes ahead of the others. Recipes
    that cannot match the best resulting cost are then pruned, which does not affect the result.
    """
    if not unit_costs:
        raise ValueError("No compound has a price")
    cleaned = with_clean_measurements(samples).select(KEY, "variety", *MEASUREMENTS)
    valid_samples = cleaned.filter(" AND ".join(f"{name} > 0" for name in MEASUREMENTS))
    floors = valid_samples.agg(
        *[percentile_approx(name, FLOOR_QUANTILE).alias(name) for name in unit_costs]
    ).first()
    cost = sum(col(name) * price for name, price in unit_costs.items())
    probability = col("probability")

    def score_and_filter(recipes: DataFrame) -> DataFrame:
        scored = classifier.score(with_derived_features(recipes))
        feasible = with_shared_column(scored, "probability", probability).filter(
            probability >= min_probability
        )
        return feasible.select(
            cost.alias("cost"),
            "probability",
            *MEASUREMENTS,
            KEY,
            "variety",
            "sample_cost",
        )

    def select_cheapest(recipes: DataFrame, group_col: str) -> DataFrame:
        return (
            recipes.groupBy(group_col)
            .agg(F.min(struct(*recipes.columns)).alias("best"))
            .select("best.*")
        )

    steps = [("", 0.0), *((name, size) for name in unit_costs for size in step_sizes)]
    moves = array(
        *[
            struct(lit(name).alias("compound"), lit(size).alias("cut"))
            for name, size in steps
        ]
    )
    reduced_amounts = {
        name: when(
            (col("compound") == name) & (col(name) > floors[name]),
            col(name) - col("cut") * (col(name) - floors[name]),
        ).otherwise(col(name))
        for name in unit_costs
    }

    def run_greedy_passes(
        recipes: DataFrame, num_passes: int = 1, num_partitions: int | None = None
    ) -> DataFrame:
        for _ in range(num_passes):
            # A recipe's variants stay in its partition, so only the recipes are shuffled.
            partitioned = (
                recipes.repartition(num_partitions, KEY)
                if num_partitions
                else recipes.repartition(KEY)
            )
            variants = partitioned.select("*", inline(moves)).withColumns(
                reduced_amounts
            )
            recipes = materialize(
                select_cheapest(score_and_filter(variants), KEY), "recipes"
            )
        return recipes

    recipes = materialize(
        score_and_filter(valid_samples.withColumn("sample_cost", cost)), "recipes"
    )
    recipes = run_greedy_passes(
        recipes, min(passes, 1), get_shuffle_partitions(samples.sparkSession)
    )
    cost_rank = row_number().over(Window.partitionBy("variety").orderBy("cost", KEY))
    top_recipes = (
        recipes.withColumn("_place", cost_rank)
        .filter(col("_place") <= SCOUTS_PER_VARIETY)
        .drop("_place")
    )
    optimized = run_greedy_passes(top_recipes, passes - 1)
    for passes_left in range(passes - 1, 0, -1):
        if all(0 <= size <= 1 for size in step_sizes):
            recipes = _prune_candidates(
                recipes, optimized, unit_costs, floors.asDict(), passes_left
            )
        recipes = run_greedy_passes(recipes)
    return select_cheapest(recipes, "variety").select(
        "variety",
        *MEASUREMENTS,
        "probability",
        "cost",
        col(KEY).alias("from_customer_id"),
        "sample_cost",
    )
