"""DuckDB reference queries for the marts and reports in ``analytics``."""

from tillhouse.plans.shared_sql import (
    LATEST_ITEMS_CTE,
    LATEST_SALES_CTE,
    PRODUCT_INTERVALS_CTE,
    WEATHER_HOURS_CTE,
    WEATHER_READINGS_CTE,
    country_code_sql,
    csv_columns_sql,
    csv_records_cte,
    sale_items_cte,
    texts,
)

COUNTRY_SALES = f"""
    WITH {LATEST_SALES_CTE}
    SELECT {country_code_sql("stores.id")} AS country_code, count(DISTINCT sales.id) AS number_of_sales
    FROM sales JOIN store_locations AS stores ON stores.id = sales.store_id
    GROUP BY ALL
"""

STORES_PER_COUNTRY = f"""
    WITH {csv_records_cte("stores_csv", '"')}
    SELECT {country_code_sql("id")} AS country_code, count(DISTINCT id) AS number_of_stores
    FROM (SELECT {csv_columns_sql("id")} FROM records) WHERE id IS NOT NULL GROUP BY ALL
"""

DAILY_SALES_AND_WEATHER = f"""
    WITH {LATEST_ITEMS_CTE}, {WEATHER_READINGS_CTE},
    takings AS (
        SELECT ts::DATE AS day, avg(cost) AS average_daily_cost, sum(cost) AS total_daily_cost
        FROM (SELECT id, ts, sum(cost) AS cost FROM latest_items GROUP BY ALL) GROUP BY ALL
    ),
    warmth AS (SELECT time::DATE AS day, avg(temperature_2m) AS average_temperature FROM readings GROUP BY ALL)
    SELECT * FROM takings LEFT JOIN warmth USING (day)
"""

RECENT_SALES_COUNT = f"""
    WITH {LATEST_SALES_CTE}
    SELECT stores.id AS store_id, count(DISTINCT sales.id) AS sales_last_7_days
    FROM store_locations AS stores LEFT JOIN sales ON sales.store_id = stores.id AND ts >= TIMESTAMP '2025-03-21'
    GROUP BY stores.id
"""

PRODUCT_HISTORY = f"""
    WITH {PRODUCT_INTERVALS_CTE}
    SELECT *, CASE WHEN end_date IS NULL THEN 'Y' ELSE 'N' END AS current_record FROM product_history
"""

PRODUCT_CURRENT_STATE = f"""
    WITH {PRODUCT_INTERVALS_CTE}
    SELECT id, name, ingredients, start_date AS changed_at FROM product_history WHERE end_date IS NULL
"""

POPULAR_INGREDIENT_COMBINATIONS = f"""
    WITH {LATEST_SALES_CTE}, {sale_items_cte("sales")},
    mixes AS (
        SELECT list_sort(list_distinct({texts("item", "$.ingredients")})) AS mix
        FROM items WHERE lower(item ->> 'id') = 'custom'
    ),
    sold AS (
        SELECT array_to_string(mix, '+') AS combination, count(*) AS times_sold
        FROM mixes WHERE len(mix) > 0 GROUP BY ALL
    )
    SELECT row_number() OVER (ORDER BY times_sold DESC, combination) AS rank, * FROM sold QUALIFY rank <= 20
"""

PRODUCT_SALES_AS_OF = f"""
    WITH {LATEST_SALES_CTE}, {sale_items_cte("sales")}, {PRODUCT_INTERVALS_CTE},
    sold AS (SELECT item ->> 'id' AS product_id, ts, cost FROM items)
    SELECT product_id, CASE WHEN end_date IS NULL OR ts < end_date THEN name END AS product_name,
           count(*) AS items_sold, sum(cost) AS revenue
    FROM sold ASOF LEFT JOIN product_history ON id = product_id AND ts >= start_date
    GROUP BY ALL
"""

LOYALTY_CUSTOMER_SPEND = f"""
    WITH {LATEST_SALES_CTE}, {sale_items_cte("sales")},
    bought AS (SELECT id, count(*) AS items, sum(cost) AS spend FROM items GROUP BY id)
    SELECT store_id || '-' || customer_id AS unique_customer_id, count(*) AS visits, min(ts) AS first_ts,
           max(ts) AS last_ts, coalesce(sum(items), 0)::BIGINT AS items_bought, coalesce(sum(spend), 0) AS total_spend
    FROM sales LEFT JOIN bought USING (id)
    WHERE store_id IS NOT NULL AND customer_id != 0
    GROUP BY ALL
"""

WEATHER_HOURLY_SERIES = f"""
    WITH {WEATHER_HOURS_CTE}
    SELECT response_id, position, latitude, longitude, time, temperature_2m, rain FROM hours
"""

TRADING_SLOT_COVERAGE = f"""
    WITH {LATEST_SALES_CTE},
    slots AS (
        SELECT store_id, day::DATE AS day, day + INTERVAL 7 HOUR + unnest(range(84)) * INTERVAL 10 MINUTE AS slot
        FROM (
            SELECT DISTINCT id AS store_id,
                   unnest(generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2025-03-15', INTERVAL 1 DAY)) AS day
            FROM store_locations
        )
    ),
    traded AS (SELECT store_id, time_bucket(INTERVAL 10 MINUTE, ts) AS slot, count(*) AS sales FROM sales GROUP BY ALL)
    SELECT store_id, day, coalesce(sum(sales), 0)::BIGINT AS sale_count, count(*) FILTER (sales IS NULL) AS idle_slots,
           min(slot) FILTER (sales IS NULL) AS first_idle_slot
    FROM slots LEFT JOIN traded USING (store_id, slot)
    GROUP BY ALL
"""

BUSY_TIME_SALES = f"""
    WITH {LATEST_SALES_CTE},
    flagged AS (
        SELECT ts, CASE WHEN store_id LIKE 'N%' THEN 'NZ' ELSE 'AU' END AS country, hour(ts) AS hour,
               country || ' ' || ts::DATE IN (
                   'AU 2024-11-05', 'AU 2024-12-25', 'AU 2025-03-10', 'NZ 2024-11-15', 'NZ 2024-12-25', 'NZ 2025-03-24'
               ) AS is_holiday
        FROM sales
    )
    SELECT country, hour, is_holiday,
           hour IN (11, 12, 16, 17) OR (is_holiday OR isodow(ts) > 5 OR month(ts) NOT BETWEEN 3 AND 11)
               AND (hour BETWEEN 10 AND 14 OR hour BETWEEN 16 AND 19) AS is_busy,
           count(*) AS sale_count
    FROM flagged GROUP BY ALL
"""
