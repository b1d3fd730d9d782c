"""DuckDB reference SQL for the model features and label."""

MODEL_FEATURES = """
SELECT id, usd_goal_real, backers, main_category,
       (dense_rank() OVER (ORDER BY main_category) - 1)::INT AS category_code,
       (state = 'successful')::INT AS target
FROM campaigns
WHERE usd_goal_real IS NOT NULL AND backers IS NOT NULL AND main_category IS NOT NULL
"""
