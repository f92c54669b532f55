"""Reference SQL (DuckDB dialect) for the demand panel, features and split, used to test them."""

from shelfwise.operators.cleaning_sql import CLEAN_LEDGER_CTES, SALES_CTES

PANEL_CTES = f"""{CLEAN_LEDGER_CTES}, {SALES_CTES},
panel AS (
    SELECT i.week_start AS date, i.store_id, i.product_id, coalesce(o.q, 0)::BIGINT AS units_sold
    FROM clean_inventory i
    LEFT JOIN (SELECT week_start, store_id, product_id, sum(quantity) AS q FROM sales GROUP BY ALL) o
      USING (week_start, store_id, product_id)
),
rng AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
panel_failures AS (
    SELECT * FROM (
        SELECT store_id, product_id, count(DISTINCT date)::BIGINT AS weeks_present,
               (max((hi - lo) // 7 + 1) - count(DISTINCT date) FILTER (
                    WHERE (date - lo) % 7 = 0 AND date BETWEEN lo AND hi))::BIGINT AS weeks_missing,
               (count(*) - count(DISTINCT date))::BIGINT AS duplicate_keys,
               count(*) FILTER (WHERE isodow(date) <> 1)::BIGINT AS non_monday
        FROM panel, rng GROUP BY store_id, product_id
    ) WHERE weeks_missing > 0 OR duplicate_keys > 0 OR non_monday > 0
),
complete AS (SELECT p.* FROM panel p ANTI JOIN panel_failures f USING (store_id, product_id)),
features AS (
    SELECT date, store_id, product_id, units_sold,
           (lag(units_sold, 1) OVER w)::DOUBLE AS lag_1,
           (lag(units_sold, 7) OVER w)::DOUBLE AS lag_7,
           CASE WHEN count(units_sold) OVER w7 = 7 THEN avg(units_sold) OVER w7 END AS rolling_mean_7,
           CASE WHEN count(units_sold) OVER w30 = 30 THEN avg(units_sold) OVER w30 END AS rolling_mean_30,
           month(date)::INTEGER AS month, weekofyear(date)::INTEGER AS week_of_year
    FROM complete
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date),
           w7 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w30 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
eligible AS (
    SELECT * FROM features WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL
      AND rolling_mean_30 IS NOT NULL AND month IS NOT NULL AND week_of_year IS NOT NULL
),
cutoff AS (
    SELECT date AS cutoff FROM (
        SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n
        FROM (SELECT DISTINCT date FROM eligible)
    ) WHERE i = floor(n * 0.8)
),
split AS (
    SELECT e.*, CASE WHEN e.date < c.cutoff THEN 'train' ELSE 'test' END AS split
    FROM eligible e, cutoff c
)"""

_P = f"WITH {PANEL_CTES}"

WEEKLY_DEMAND_SERIES_SQL = f"{_P} SELECT date, store_id, product_id, units_sold FROM panel"

CHECK_PANEL_SQL = f"{_P} SELECT * FROM panel_failures ORDER BY store_id, product_id"

DEMAND_FEATURES_SQL = f"{_P} SELECT * FROM features"

CHRONOLOGICAL_SPLIT_SQL = f"{_P} SELECT date, store_id, product_id, split FROM split"

NAIVE_FORECAST_SQL = f"""{_P}
SELECT date, store_id, product_id, lag_1 AS prediction FROM split WHERE split = 'test'"""

NEXT_WEEK_FEATURES_SQL = f"""{_P},
tops AS (SELECT store_id, product_id, max(date) AS last FROM complete GROUP BY ALL),
extended AS (
    SELECT date, store_id, product_id, units_sold, false AS new FROM complete
    UNION ALL
    SELECT last + 7, store_id, product_id, NULL, true FROM tops
),
f AS (
    SELECT date, store_id, product_id, new,
           (lag(units_sold, 1) OVER w)::DOUBLE AS lag_1,
           (lag(units_sold, 7) OVER w)::DOUBLE AS lag_7,
           CASE WHEN count(units_sold) OVER w7 = 7 THEN avg(units_sold) OVER w7 END AS rolling_mean_7,
           CASE WHEN count(units_sold) OVER w30 = 30 THEN avg(units_sold) OVER w30 END AS rolling_mean_30,
           month(date)::INTEGER AS month, weekofyear(date)::INTEGER AS week_of_year
    FROM extended
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date),
           w7 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w30 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT date, store_id, product_id, lag_1, lag_7, rolling_mean_7, rolling_mean_30, month, week_of_year
FROM f WHERE new"""

FORECAST_DATASET_SUMMARY_SQL = f"""{_P}
SELECT (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM features))::BIGINT AS series,
       (SELECT count(*) FROM features)::BIGINT AS observations,
       (SELECT count(*) FROM features WHERE units_sold = 0)::BIGINT AS zero_sales_weeks,
       (SELECT count(*) FROM split)::BIGINT AS eligible_rows,
       (SELECT count(*) FROM split WHERE split = 'train')::BIGINT AS train_rows,
       (SELECT count(*) FROM split WHERE split = 'test')::BIGINT AS test_rows,
       (SELECT min(date) FROM split WHERE split = 'train') AS train_date_min,
       (SELECT max(date) FROM split WHERE split = 'train') AS train_date_max,
       (SELECT min(date) FROM split WHERE split = 'test') AS test_date_min,
       (SELECT max(date) FROM split WHERE split = 'test') AS test_date_max"""
