"""DuckDB reference queries for the demand jobs that precede model training."""

from larder.plans.shared_sql import CLEAN_MEALS, SCHOOL_IDS, trim

DAILY_DEMAND = f"""
WITH {CLEAN_MEALS}, {SCHOOL_IDS}
SELECT school_id, ingredient_id, meal_date AS base_date, max(actual_meal_cnt) AS actual_meal_cnt,
       student_cnt, sum(actual_meal_cnt::DECIMAL(20,0) * qty_per_meal) AS estimated_demand,
       month(meal_date)::INTEGER AS month, (isodow(meal_date) - 1)::INTEGER AS day_of_week
FROM cleaned_meals m JOIN school_ids USING (school_name) JOIN schools USING (school_id)
JOIN menu_recipe r ON m.menu_type = {trim("r.menu_type")} AND qty_per_meal > 0
GROUP BY ALL
"""

DEMAND_FEATURES = f"""
SELECT school_id, ingredient_id, base_date, demand AS estimated_demand, actual_meal_cnt,
       student_cnt, month, day_of_week, (day_of_week IN (5, 6))::INTEGER AS is_weekend,
       lag(demand, 1) OVER series AS lag_1, lag(demand, 3) OVER series AS lag_3,
       avg(demand) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7_mean
FROM (SELECT *, estimated_demand::DOUBLE AS demand FROM ({DAILY_DEMAND}))
WINDOW series AS (PARTITION BY school_id, ingredient_id ORDER BY base_date)
QUALIFY row_number() OVER series > 3
"""

CHRONOLOGICAL_SPLIT = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY base_date) AS date_no FROM ({DEMAND_FEATURES}))
SELECT if(date_no <= (SELECT max(date_no) FROM ranked) * 4 // 5, 'train', 'test') AS split,
       min(base_date) AS first_date, max(base_date) AS last_date,
       count(DISTINCT base_date) AS date_count, count(*) AS row_count,
       avg(estimated_demand) AS mean_demand
FROM ranked GROUP BY 1
"""
