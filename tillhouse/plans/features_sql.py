"""DuckDB reference queries for the jobs in ``features`` that have exact results."""

from tillhouse.ml.oranges import MEASUREMENTS
from tillhouse.plans.shared_sql import parse_double_sql

_MEASUREMENTS_CTE = f"""
    names AS (SELECT unnest({list(MEASUREMENTS)}) AS name),
    measured AS (
        SELECT customer_id, name, CASE WHEN isfinite(value) THEN value END AS value
        FROM (
            SELECT customer_id, unnest({list(MEASUREMENTS)}) AS name, unnest([{", ".join(MEASUREMENTS)}]) AS value
            FROM (SELECT * REPLACE ({parse_double_sql("sulfur_dioxide")} AS sulfur_dioxide) FROM orange_samples)
        )
    )"""

_DERIVED_FEATURES_CTE = """
    derived AS (
        SELECT *, CASE WHEN isfinite(ph) AND isfinite(pow(10, -ph)) THEN pow(10, -ph) END AS h_concentration,
               CASE WHEN isfinite(residual_sugar) AND isfinite(citric_acid / nullif(residual_sugar, 0))
                    THEN citric_acid / residual_sugar END AS raw_ratio,
               CASE WHEN raw_ratio > 0 THEN ln(raw_ratio) END AS acidity_ratio
        FROM orange_samples
    )"""


def _bin(column: str, window: str) -> str:
    min_value = f"min({column}) OVER ({window})"
    max_value = f"max({column}) OVER ({window})"
    bin_index = f"floor(20 * ({column} - {min_value}) / ({max_value} - {min_value}))"
    return f"CASE WHEN {min_value} = {max_value} THEN 0 ELSE least(19, {bin_index}) END::INTEGER"


SAMPLE_COLUMN_PROFILE = f"""
    WITH {_MEASUREMENTS_CTE}
    SELECT name AS column_name, count(customer_id) - count(value) AS missing_count, count(value) AS value_count,
           count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean, var_samp(value) AS variance, count(DISTINCT value) = 1 AS is_constant
    FROM names LEFT JOIN measured USING (name) GROUP BY name
"""

FEATURE_CORRELATIONS = f"""
    WITH {_MEASUREMENTS_CTE},
    observed AS (
        SELECT a.name AS feature_a, b.name AS feature_b, count(*) AS pairs,
               CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
                   AS correlation
        FROM measured AS a JOIN measured AS b ON a.customer_id = b.customer_id AND a.name < b.name
        WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL
    )
    SELECT feature_a, feature_b, coalesce(pairs, 0) AS pair_count, correlation
    FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names AS a JOIN names AS b ON a.name < b.name)
    LEFT JOIN observed USING (feature_a, feature_b)
"""

FEATURE_BINS_BY_LABEL = f"""
    SELECT *, count(*) AS sample_count
    FROM (
        SELECT {_bin("vitamin_c", "")} AS vitamin_c_bin, {_bin("enzymes", "")} AS enzymes_bin, quality
        FROM orange_samples WHERE isfinite(vitamin_c) AND isfinite(enzymes)
    )
    GROUP BY ALL
"""

FEATURE_HISTOGRAMS = f"""
    WITH {_DERIVED_FEATURES_CTE},
    stacked AS (
        UNPIVOT (SELECT h_concentration, raw_ratio, acidity_ratio FROM derived) ON COLUMNS(*) INTO NAME feature VALUE x
    ),
    binned AS (
        SELECT *, {_bin("x", "PARTITION BY feature")} AS bin, x - avg(x) OVER (PARTITION BY feature) AS centred
        FROM stacked
    ),
    shapes AS (
        SELECT feature, CASE WHEN min(x) < max(x) THEN avg(centred ^ 3) / avg(centred ^ 2) ^ 1.5 END AS skewness
        FROM binned GROUP BY feature
    )
    SELECT feature, bin, count(*) AS sample_count, skewness FROM binned JOIN shapes USING (feature) GROUP BY ALL
"""

ORANGE_FEATURE_TABLE = f"""
    WITH {_DERIVED_FEATURES_CTE}
    SELECT customer_id, ph, citric_acid, residual_sugar, h_concentration, acidity_ratio FROM derived
"""

TRAINING_SET_LOOKUP = f"""
    WITH {_DERIVED_FEATURES_CTE}
    SELECT customer_id, variety, vitamin_c, h_concentration,
           CASE WHEN ph IS NOT NULL THEN acidity_ratio END AS acidity_ratio, ph IS NOT NULL AS found,
           CASE WHEN quality = 'Good' THEN 1 ELSE 0 END AS label
    FROM derived
"""

PREPROCESS_FEATURES = f"""
    WITH {_MEASUREMENTS_CTE},
    training AS (
        SELECT customer_id, coalesce(variety, '') AS category FROM orange_samples WHERE (customer_id % 10 + 10) % 10 < 7
    ),
    means AS (
        SELECT name, avg(value) AS mean, min(value) < max(value) AS varies
        FROM measured JOIN training USING (customer_id) GROUP BY name
    ),
    scales AS (
        SELECT name, mean, stddev_pop(coalesce(value, mean)) AS deviation
        FROM measured JOIN training USING (customer_id) JOIN means USING (name) WHERE varies GROUP BY ALL
    ),
    cells AS (
        SELECT customer_id, 0 AS block, 'variety=' || category AS feature,
               (category = coalesce(variety, ''))::DOUBLE AS value
        FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM training)) AS category FROM orange_samples)
        UNION ALL
        SELECT customer_id, 1, name, coalesce(round((value - mean) / deviation, 8), 0)
        FROM measured LEFT JOIN scales USING (name)
    )
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY block, feature) - 1 AS position,
           feature, value
    FROM cells
"""
