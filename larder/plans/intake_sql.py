"""DuckDB reference queries for the cleaning jobs."""

from larder.plans.shared_sql import CLEAN_CONTRACTS, CLEAN_MEALS

CLEANED_MEALS = f"""
WITH {CLEAN_MEALS}
SELECT *, month(meal_date)::INTEGER AS month, (isodow(meal_date) - 1)::INTEGER AS day_of_week
FROM cleaned_meals
"""

CLEANED_CONTRACTS = f"WITH {CLEAN_CONTRACTS} SELECT * FROM cleaned_contracts"
