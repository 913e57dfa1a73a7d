"""Batch scoring and evaluation of saved regression and classification models, without refitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
)

from playgauge.functions.fields import cohort, has_hours
from playgauge.functions.metrics import (
    mean_squared_error,
    regression_metrics,
    over_under_counts,
)
from playgauge.models.linear import REGRESSION_TARGETS, predict_saved, predicted_label
from playgauge.operators.features import feature_columns, read_features
from playgauge.operators.ordering import with_running_totals
from playgauge.sources.outputs import publish, publish_report
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_table


def _read_saved_models(spark: SparkSession, data_dir: str, *targets: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models").where(
        col("target").isin(*targets)
    )


def _class_counts(mask: Column | bool = True, prefix: str = "") -> list[Column]:
    """Count the rows matching ``mask`` in the ``high`` and ``low`` classes, using the model's hours threshold."""
    is_high = col("hours") > col("model.threshold")
    return [
        count_if(is_high & mask).alias(f"{prefix}high"),
        count_if(~is_high & mask).alias(f"{prefix}low"),
    ]


def score_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every review with every saved model and write the predictions partitioned by model.

    ``prediction`` is in hours for a regression and is the probability of high hours for a classifier, which also
    outputs a ``predicted_label``.
    """
    scored = predict_saved(
        read_features(spark, data_dir), read_table(spark, data_dir, "saved_models")
    )
    # Keep model_name in the data files too, because partition paths cannot distinguish an empty string from null.
    predictions = scored.select(
        "review_no", "model_name", "prediction", predicted_label()
    )
    predictions = predictions.withColumn("model", col("model_name"))
    return publish(
        predictions,
        f"{resolve_output_folder(spark, out_dir)}/predictions",
        partition_by=["model"],
    ).drop("model")


def select_best_estimator(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved regressions on newly crawled reviews and publish the best one as ``current_model``.

    Models are compared on the hours scale regardless of their training target. Redelivered records are deduplicated.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    models = _read_saved_models(spark, data_dir, *REGRESSION_TARGETS)
    feed = read_table(spark, data_dir, "review_feed").where(has_hours())
    scored = predict_saved(
        feed.select("delivery_no", "hours", *feature_columns()).distinct(), models
    )
    metrics = regression_metrics(col("prediction"), col("hours"))
    comparison = materialize(
        scored.groupBy("model_name").agg(F.count("*").alias("n_test"), *metrics)
    )

    best = comparison.orderBy("mse", "model_name").first()
    is_best = col("model_name") == (best.model_name if best else None)
    if best:
        publish(models.where(is_best), f"{out_dir}/current_model")
    return publish_report(
        comparison.withColumn("is_lowest_mse", is_best),
        f"{out_dir}/estimator_comparison",
    )


def saved_model_errors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved regression's errors per product to show where it overpredicts or underpredicts."""
    reviews = read_features(spark, data_dir, "product_id").where(
        has_hours() & col("product_id").isNotNull()
    )
    scored = predict_saved(
        reviews, _read_saved_models(spark, data_dir, *REGRESSION_TARGETS)
    )
    prediction = col("prediction")
    hours = col("hours")
    return scored.groupBy("model_name", "product_id").agg(
        F.count("*").alias("n_reviews"),
        mean_squared_error(prediction, hours).alias("mse"),
        avg(prediction - hours).alias("mean_error"),
        *over_under_counts(prediction, hours),
    )


def saved_classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved classifier's exact ROC AUC, overall and per year cohort.

    Cumulative counts avoid a pairwise join: each positive outranks all lower-scored negatives, and ties count half.
    """
    scored = predict_saved(
        read_features(spark, data_dir).where(has_hours()),
        _read_saved_models(spark, data_dir, "high_hours"),
    )
    cohorts = {
        "all": lit(True),
        **{name: cohort(col("year")) == name for name in ("old", "new")},
    }
    counts = [
        count
        for name, in_cohort in cohorts.items()
        for count in _class_counts(in_cohort, prefix=f"{name}_")
    ]
    by_score = scored.groupBy("model_name", "score").agg(*counts)
    running_totals = with_running_totals(
        by_score, ["model_name"], "score", [f"{name}_low" for name in cohorts]
    )

    def compute_auc(name: str) -> Column:
        positives = col(f"{name}_high")
        negatives = col(f"{name}_low")
        u_statistic = F.sum(positives * (col(f"{name}_low_so_far") - negatives / 2))
        return struct(
            lit(name).alias("cohort"),
            F.sum(positives).alias("n_high"),
            F.sum(negatives).alias("n_low"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )

    auc_by_model = running_totals.groupBy("model_name").agg(
        array(*map(compute_auc, cohorts)).alias("areas")
    )
    return auc_by_model.select("model_name", inline("areas")).where(
        "n_high + n_low > 0"
    )


def saved_classifier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved classifier's false positives and false negatives at every probability cutoff from 1% to 99%.

    Each review is bucketed by the highest cutoff it exceeds; cumulative sums over the 100 buckets give the curve.
    """
    models = _read_saved_models(spark, data_dir, "high_hours")
    scored = predict_saved(read_features(spark, data_dir).where(has_hours()), models)
    rounded_pct = rint(col("prediction") * 100)
    bucket = greatest(
        rounded_pct - (col("prediction") <= rounded_pct / 100).cast("int"), lit(0)
    ).cast("int")
    counts = scored.groupBy("model_name", bucket.alias("cutoff_percent")).agg(
        *_class_counts()
    )
    cutoffs = models.select(
        "model_name", explode(sequence(lit(0), lit(99))).alias("cutoff_percent")
    )
    # With a left join, the optimizer would score every review again just to check that the join key is not null.
    counts = cutoffs.join(counts, ["model_name", "cutoff_percent"], "full").fillna(
        0, ["high", "low"]
    )

    w_model = Window.partitionBy("model_name")
    w_cutoff = w_model.orderBy(desc("cutoff_percent"))
    n_reviews = F.sum(col("high") + col("low"))
    n_over = F.sum("low").over(w_cutoff)
    n_under = F.sum("high").over(w_model) - F.sum("high").over(w_cutoff)
    curve = counts.select(
        "model_name",
        "cutoff_percent",
        n_reviews.over(w_cutoff).alias("n_flagged"),
        n_over.alias("n_over"),
        n_under.alias("n_under"),
        (1 - try_divide(n_over + n_under, n_reviews.over(w_model))).alias("accuracy"),
    )
    return curve.where(col("cutoff_percent") > 0)
