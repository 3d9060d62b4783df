"""Learned and scored views: failure risk per run, message clusters, line surprise, volume forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.levels import LEVELS
from peerscope.functions.templates import message_template
from peerscope.functions.timeutil import HOUR_US, floor_ts
from peerscope.operators.components import components
from peerscope.operators.core import distinct_events
from peerscope.plans.common import record_lines
from peerscope.session import fresh_dir, work_root
from peerscope.sources import tables

FOLDS = 5


def run_features(spark: SparkSession, root: str) -> DataFrame:
    """Per run with events: event count, share of each level and of invalid levels, error share.

    Only the run's own events are used, never how it ended.
    """
    events = tables.log_events(spark, root).withColumn("empty", F.coalesce("message", F.lit("")) == "")
    ev = distinct_events(events, ["run_id", "level", "empty"], F.col("run_id").isNotNull(), known_levels=True)
    counts = ev.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col("level") == name, 1)).alias(f"c_{name.lower()}") for name in LEVELS],
        F.count(F.when(F.col("empty"), 1)).alias("c_empty"),
    )
    shares = [(F.col(f"c_{n.lower()}") / F.col("n")).alias(f"s_{n.lower()}") for n in LEVELS]
    invalid = (F.col("n") - sum((F.col(f"c_{n.lower()}") for n in LEVELS), F.lit(0))) / F.col("n")
    return counts.select(
        "run_id",
        F.log1p("n").alias("log_n"),
        *shares,
        invalid.alias("s_invalid"),
        ((F.col("c_error") + F.col("c_fatal")) / F.col("n")).alias("s_errors"),
        (F.col("c_empty") / F.col("n")).alias("s_empty"),
    )


FEATURES = ["log_n", *[f"s_{n.lower()}" for n in LEVELS], "s_invalid", "s_errors", "s_empty"]


def _model(reg: float = 0.05) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )


def run_failure_prediction(spark: SparkSession, root: str, folds: int = FOLDS) -> DataFrame:
    """``run_id, p_fail``: probability that a run ends abnormally, from its level mix.

    Labeled runs (known exit code) are cross-fitted: each fold is scored by a
    logistic regression trained on the other folds, so no run is scored by a
    model that saw it. Runs without an exit code are scored by a model
    trained on all labeled runs. Training runs on Spark ML over one row per
    run.
    """
    runs = tables.peer_runs(spark, root).select("run_id", "exit_code")
    data = run_features(spark, root).join(runs, "run_id")
    label = F.when(F.col("exit_code").isNull(), None).otherwise((F.col("exit_code") != 0).cast("double"))
    data = data.withColumn("label", label).withColumn(
        "_fold", F.pmod(F.xxhash64("run_id"), F.lit(folds)).cast("int")
    )
    work_root(spark)
    data = data.checkpoint(eager=True)
    labeled = data.where(F.col("label").isNotNull())
    unlabeled = data.where(F.col("label").isNull())

    def p_fail(scored: DataFrame) -> DataFrame:
        return scored.select("run_id", vector_to_array("probability")[1].alias("p_fail"))

    parts = []
    for f in range(folds):
        train = labeled.where(F.col("_fold") != f)
        test = labeled.where(F.col("_fold") == f)
        parts.append(p_fail(_fit_or_prior(train).transform(test)))
    parts.append(p_fail(_fit_or_prior(labeled).transform(unlabeled)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class _Prior:
    """Stands in for a model when the training folds hold one class only."""

    def __init__(self, rate: float):
        self.rate = rate

    def transform(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector

        p = F.lit(self.rate)
        return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))


def _fit_or_prior(train: DataFrame):
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0.0
    if n == 0:
        return _Prior(0.5)
    if pos in (0, n):
        return _Prior((pos + 0.5) / (n + 1.0))
    return _model().fit(train)


def template_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Group message templates that differ in words, not only numbers.

    Templates with the same number of words (three or more) are linked when
    the first half or the second half of their words is identical; any two
    templates that differ in one word share one half, so every one-word
    variant is linked. Nothing is paired up: each template has one link for
    each half, to the least template with the same one. Templates and links are
    stored once, and the links are contracted until only clusters are left, so
    no round reads the events again. Returns ``template, cluster`` (the cluster's
    smallest template), ``n_templates``, ``n_events`` (events of the template)
    and ``cluster_events``.
    """
    ev = distinct_events(tables.log_events(spark, root), ["message"], F.col("message").isNotNull())
    counted = ev.groupBy(message_template("message").alias("template")).agg(F.count(F.lit(1)).alias("n_events"))
    stored = fresh_dir(spark, "templates")
    counted.withColumn("tid", F.xxhash64("template")).write.parquet(stored)
    per_template = spark.read.schema("template STRING, n_events BIGINT, tid BIGINT").parquet(stored)
    words = F.split(F.trim(F.col("template")), r"\s+")
    keyed = per_template.select("tid", words.alias("_w")).where(F.size("_w") >= 3)
    n = F.size("_w")
    half = F.floor(n / 2).cast("int")
    first = F.xxhash64(n, F.lit("first"), F.concat_ws(" ", F.slice("_w", F.lit(1), half)))
    second = F.xxhash64(n, F.lit("second"), F.concat_ws(" ", F.slice("_w", half + 1, n - half)))
    halves = keyed.select(F.col("tid").alias("id"), F.explode(F.array(first, second)).alias("key"))
    links = halves.join(halves.groupBy("key").agg(F.min("id").alias("low")), "key").select("id", "low")
    found = components(links).select(F.col("id").alias("tid"), "low")
    labels = per_template.select("tid").join(found, "tid", "left").select("tid", F.coalesce("low", "tid").alias("label"))
    out = per_template.join(labels, "tid")
    clusters = out.groupBy("label").agg(
        F.min("template").alias("cluster"),
        F.count(F.lit(1)).alias("n_templates"),
        F.sum("n_events").alias("cluster_events"),
    )
    return out.join(clusters, "label").select("template", "cluster", "n_templates", "n_events", "cluster_events")


def line_anomaly_scoring(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Surprise of each captured record line given its peer and logger, in nats.

    score = -ln P(template | peer, logger) - ln P(level | peer, logger), both
    with add-one smoothing. The lines are parsed and masked once and stored. Those
    of one peer, logger, template and level are counted together, and all other
    counts are sums of these. Each combination is scored once, and the lines look
    their score up by all four columns, so those of a busy peer and logger are
    spread.
    """
    stored = fresh_dir(spark, "record-lines")
    record_lines(spark, root, parsed).select(
        "run_id", "line_pos", "peer_id", "logger", "level", message_template("message").alias("template")
    ).write.parquet(stored)
    schema = "run_id BIGINT, line_pos INT, peer_id INT, logger STRING, level STRING, template STRING"
    rec = spark.read.schema(schema).parquet(stored)
    key = ["peer_id", "logger"]
    counts = rec.groupBy(*key, "template", "level").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    by_template = counts.groupBy(*key, "template").agg(F.sum("c").alias("n_t"))
    by_level = counts.groupBy(*key, "level").agg(F.sum("c").alias("n_l"))
    by_key = by_template.groupBy(*key).agg(F.sum("n_t").alias("n"), F.count(F.lit(1)).alias("k"))
    kinds = (
        counts.select(*key, "template", "level")
        .join(by_key, key)
        .join(by_template, [*key, "template"])
        .join(by_level, [*key, "level"])
    )
    score = -F.log((F.col("n_t") + 1) / (F.col("n") + F.col("k") + 1)) - F.log(
        (F.col("n_l") + 1) / (F.col("n") + len(LEVELS))
    )
    scores = kinds.select(*key, "template", "level", score.alias("score"))
    return rec.join(scores, [*key, "template", "level"]).select(
        "run_id", "line_pos", "peer_id", "logger", "level", "template", "score"
    )


def log_volume_forecast(spark: SparkSession, root: str, history_days: int = 7) -> DataFrame:
    """Next-day hourly record volume per peer: the mean of the same hour over the last ``history_days`` days.

    The next day follows the last day with any event; silent hours count as
    zero. Returns ``peer_id, hour`` (24 rows per peer of peer_hosts) and
    ``forecast``.
    """
    ev = distinct_events(tables.log_events(spark, root), ["peer_id", "ts"])
    last_day = ev.select(F.max(F.to_date("ts"))).scalar()
    start = F.date_sub(last_day, history_days - 1)
    recent = ev.where(F.to_date("ts") >= start).groupBy(
        "peer_id", F.hour(floor_ts("ts", HOUR_US)).alias("h")
    ).agg(F.count(F.lit(1)).alias("n"))
    grid = tables.peer_hosts(spark, root).select("peer_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    next_day = F.date_add(last_day, 1).cast("timestamp_ntz")
    out = grid.join(recent, ["peer_id", "h"], "left")
    return out.select(
        "peer_id",
        F.timestamp_add("HOUR", F.col("h"), next_day).alias("hour"),
        (F.coalesce(F.col("n"), F.lit(0)) / F.lit(float(history_days))).alias("forecast"),
    )
