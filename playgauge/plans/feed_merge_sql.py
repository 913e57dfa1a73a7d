"""DuckDB reference query for the feed merge."""

MERGE_FEED_RATINGS = """
WITH started AS (
    SELECT username, product_id, hours FROM reviews WHERE isfinite(hours)
    QUALIFY row_number() OVER (PARTITION BY username, product_id ORDER BY review_no DESC) = 1),
delivered AS (
    SELECT username, product_id, hours, delivery_no FROM review_feed WHERE isfinite(hours)
    QUALIFY row_number() OVER (PARTITION BY username, product_id ORDER BY crawled_at DESC, delivery_no DESC) = 1)
SELECT username, product_id, coalesce(d.hours, s.hours) AS hours, delivery_no,
    CASE WHEN d.hours IS NULL THEN 'kept' WHEN s.hours IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM started s FULL JOIN delivered d USING (username, product_id)
WHERE username IS NOT NULL AND product_id IS NOT NULL
"""
