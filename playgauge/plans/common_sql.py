"""SQL fragments shared by the DuckDB reference queries."""

FEATURE_LIST = "review_word_count, products, page_order, early_access, page"
FEATURE_NAMES = (
    "['review_word_count', 'products', 'page_order', 'early_access', 'page']"
)


def features_sql(table: str) -> str:
    """Build SQL selecting review features as doubles, ``year``, ``cohort``, finite ``hours`` and ``log_hours``."""
    return rf"""
    SELECT * EXCLUDE (text) REPLACE (
            products::DOUBLE AS products, page_order::DOUBLE AS page_order, page::DOUBLE AS page,
            early_access::INT::DOUBLE AS early_access, CASE WHEN isfinite(hours) THEN hours END AS hours),
        len(regexp_extract_all(text, '[^\s\x0b\x1c-\x1f\x{{85}}\p{{Z}}]+'))::DOUBLE AS review_word_count,
        CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date >= '0001'
            THEN year(try_cast(date AS DATE)) END::INT AS year,
        CASE WHEN year <= 2014 THEN 'old' WHEN year >= 2015 THEN 'new' ELSE 'undated' END AS cohort,
        CASE WHEN isfinite(hours) AND hours > -1 THEN log2(hours + 1) END AS log_hours
    FROM {table}"""


def bucket(salt: str) -> str:
    """Build SQL for a review's hash bucket from 0 to 99. ``salt`` is 's' for sampling or 't' for splitting."""
    return f"(('0x' || left(md5('{salt}' || review_no), 8))::BIGINT % 100)::INT"


def model_predictions_sql(relation: str) -> str:
    """Build SQL adding each saved model's columns, linear score ``z`` and ``prediction`` to the feature rows."""
    terms = " + ".join(
        f"weights[{i}] * ((coalesce({name}, fills[{i}]) - centers[{i}]) / spreads[{i}])"
        for i, name in enumerate(FEATURE_LIST.split(", "), start=1)
    )
    return f"""
    SELECT *, intercept + {terms} AS z,
        CASE target WHEN 'hours' THEN z WHEN 'log_hours' THEN pow(2, z) - 1 ELSE 1 / (1 + exp(-z)) END AS prediction
    FROM {relation}, saved_models"""


def factor_predictions_sql(relation: str) -> str:
    """Build SQL adding ``prediction`` from the saved factors, null if the user or product is unknown."""
    return f"""
    SELECT r.*, list_dot_product(u.factors::DOUBLE[], p.factors::DOUBLE[]) AS prediction
    FROM {relation} r
    LEFT JOIN saved_user_factors u ON u.username = r.username
    LEFT JOIN saved_product_factors p ON p.product_id = r.product_id"""


def error_metrics_sql(actual: str) -> str:
    """Build the SQL aggregates ``mse``, ``n_over`` and ``n_under``, comparing ``prediction`` with ``actual``."""
    return f"""avg(pow(prediction - {actual}, 2)) AS mse,
        count(*) FILTER (prediction > {actual}) AS n_over, count(*) FILTER (prediction < {actual}) AS n_under"""


POSITIONAL_SIDE = "if(row_number() OVER (ORDER BY review_no) <= count(*) OVER () * 4 // 5, 'train', 'dev') AS side"
HASH_SPLIT = f"if({bucket('t')} < 80, 'train', 'dev') AS side"

FEATURE_ROWS = f"features AS ({features_sql('reviews')})"
DELIVERIES = f"""deliveries AS (
    SELECT *, make_timestamp(epoch_us(crawled_at))::DATE AS crawl_day
    FROM ({features_sql("(SELECT DISTINCT ON (delivery_no) * FROM review_feed)")}))"""
IS_RATING = "log_hours IS NOT NULL AND username IS NOT NULL AND product_id IS NOT NULL"

SPLIT_THEN_DROP = f"""{FEATURE_ROWS},
    sides AS (SELECT * FROM (SELECT *, {POSITIONAL_SIDE} FROM features) WHERE hours IS NOT NULL)"""
DROP_THEN_SPLIT = f"""{FEATURE_ROWS},
    sides AS (SELECT *, {POSITIONAL_SIDE} FROM features WHERE hours IS NOT NULL)"""
LABELLED = f"""{DROP_THEN_SPLIT},
    labelled AS (
        SELECT *, median(hours) FILTER (side = 'train') OVER () AS threshold, (hours > threshold)::INT AS label
        FROM sides)"""
