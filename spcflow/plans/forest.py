"""Isolation-forest jobs over scored telemetry: fit, score and flag, per table or per metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow import config
from spcflow.operators.forest import fit_forest, flag_isolated, score_rows
from spcflow.operators.quantiles import exact_percentile
from spcflow.plans.history import latest_per_reading
from spcflow.plans.telemetry import Z_COLUMNS, event_final_verdict, scored_telemetry
from spcflow.session import stage, table_location

FEATURES = ["metric_value", "z_score"]
ROW_IDENTITY = ["partition", "offset", "win_start"]
HISTORY_IDENTITY = ["metric_name", "device_id", "timestamp"]
SCORE_COLUMNS = ["partition", "offset", "win_start", "metric_name", "metric_value", "z_score",
                 "iforest_score"]


def forest_scores(rows: DataFrame, model_keys: tuple[str, ...] = (),
                  features: list[str] = FEATURES, identity: list[str] = ROW_IDENTITY,
                  trees: int = config.FOREST_TREES, sample: int = config.FOREST_SAMPLE,
                  seed: int = config.FOREST_SEED, stored: bool = False) -> DataFrame:
    """``rows`` with ``iforest_score`` under a forest fitted on the same rows (one per model). They are
    read three times and so materialised first, unless they are ``stored`` already or, as readings joined to
    stored baselines are, cheaper to make again than to write."""
    staged = rows if stored else stage(rows, "forest_input")
    nodes = stage(fit_forest(staged, features, identity, model_keys, trees, sample, seed),
                  "forest_nodes")
    return score_rows(staged, nodes, features, model_keys, identity=identity)


def forest_flags(rows: DataFrame, model_keys: tuple[str, ...] = (), exact: bool = True,
                 contamination: float = config.FOREST_CONTAMINATION, **kw) -> DataFrame:
    """``rows`` with ``iforest_score`` and ``is_iforest_anomaly`` (top share per model)."""
    scored = stage(forest_scores(rows, model_keys, **kw), "forest_scores")
    return flag_isolated(scored, "iforest_score", contamination, list(model_keys), exact, stored=True)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_telemetry(spark, tables_dir).select(*Z_COLUMNS)


def iforest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored reading-window row with its isolation score under one forest."""
    return forest_scores(_scored(spark, tables_dir), stored=True).select(*SCORE_COLUMNS)


def iforest_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows with the most isolated five percent flagged (exact percentile)."""
    return forest_flags(_scored(spark, tables_dir), stored=True).select(
        *SCORE_COLUMNS, "is_iforest_anomaly")


def iforest_flags_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest flags with the threshold taken from an approximate percentile."""
    return forest_flags(_scored(spark, tables_dir), exact=False, stored=True).select(
        "partition", "offset", "win_start", "iforest_score", "is_iforest_anomaly")


def iforest_per_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forest and one five-percent threshold per metric."""
    rows = _scored(spark, tables_dir).where(F.col("metric_name").isNotNull())
    return forest_flags(rows, ("metric_name",), stored=True).select(*SCORE_COLUMNS, "is_iforest_anomaly")


def history_forest_scoring(spark: SparkSession, tables_dir: str, path: str | None = None
                           ) -> DataFrame:
    """Live telemetry scored by a forest grown on stored history, with the history's own 95th
    percentile as threshold, so that healthy live data is not flagged at a fixed rate. The forest
    and its threshold are stored and loaded again for scoring."""
    out = path or table_location(spark, "history_forest")
    nodes = history_forest(spark, tables_dir, out)
    history = latest_per_reading(spark, tables_dir).select(*HISTORY_IDENTITY, *FEATURES)
    known = stage(score_rows(history, nodes, FEATURES, identity=HISTORY_IDENTITY), "history_scores")
    exact_percentile(known, "iforest_score", 1 - config.FOREST_CONTAMINATION, (),
                     "nearest_rank", stored=True).select("percentile").write.parquet(f"{out}/threshold")
    stored = spark.read.parquet(f"{out}/threshold").first()
    threshold = F.lit(stored[0] if stored else None).cast("double")
    scored = score_rows(_scored(spark, tables_dir), nodes, FEATURES, identity=ROW_IDENTITY)
    flag = F.when(F.col("iforest_score") > threshold, 1).otherwise(0).cast("long")
    return scored.select(*SCORE_COLUMNS, threshold.alias("threshold"),
                         flag.alias("is_iforest_anomaly"))


def iforest_model_fit(spark: SparkSession, tables_dir: str, path: str | None = None
                      ) -> DataFrame:
    """Fit the forest on scored telemetry and persist its node table (trees, splits, leaf
    sizes) for scoring later data; returns the stored table."""
    nodes = fit_forest(stage(_scored(spark, tables_dir), "forest_input"), FEATURES, ROW_IDENTITY)
    out = path or table_location(spark, "iforest_model")
    nodes.withColumnRenamed("_model", "model").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


#: The metrics judged together, as columns of z-scores.
JOINT_METRICS = ("temperature", "humidity", "pressure", "vibration", "voltage")


def joint_moments(verdicts: DataFrame) -> DataFrame:
    """One row per device and time with the largest z-score of each metric it reported then."""
    scored = verdicts.where(F.col("device_id").isNotNull() & F.col("z_score").isNotNull()
                            & F.col("metric_name").isin(*JOINT_METRICS))
    columns = [f"{metric}_z" for metric in JOINT_METRICS]
    moments = scored.groupBy("device_id", "timestamp").agg(
        *(F.max(F.when(F.col("metric_name") == metric, F.col("z_score"))).alias(column)
          for metric, column in zip(JOINT_METRICS, columns, strict=True)))
    count = sum((F.col(c).isNotNull().cast("long") for c in columns), F.lit(0).cast("long"))
    return moments.withColumn("metrics", count)


def device_joint_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments at which a device's metrics are odd together, though each alone may look normal: the most
    isolated five percent under one forest over all five z-scores."""
    moments = joint_moments(event_final_verdict(spark, tables_dir))
    return forest_flags(moments, features=[f"{metric}_z" for metric in JOINT_METRICS],
                        identity=["device_id", "timestamp"])


def history_forest(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The stored node table of a forest grown on stored history; empty with fewer than two rows."""
    out = path or table_location(spark, "history_forest")
    history = stage(latest_per_reading(spark, tables_dir).select(*HISTORY_IDENTITY, *FEATURES),
                    "history")
    fit_forest(history, FEATURES, HISTORY_IDENTITY).where(F.lit(history.count() > 1)).write.parquet(
        f"{out}/nodes")
    return spark.read.parquet(f"{out}/nodes")
