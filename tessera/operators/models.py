"""Learned and statistical models of delivery: completion probability, delay profiles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES, needed_cameras
from tessera.operators.completion import arrival_presence, current_requests, request_status, within_deadline
from tessera.session import scratch_dir
from tessera.sources.sinks import stored

#: Scoring window: requests of the last 48 hours of frame time are scored.
SCORING_HOURS = 48
#: Pseudo-counts that pull small-sample rates toward the overall rate.
PRIOR_WEIGHT = 5.0


def labelled_requests(requests: DataFrame, arrivals: DataFrame,
                      ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Current requests with cameras and label 1 when every camera arrived in time."""
    status = request_status(current_requests(requests),
                            arrival_presence(within_deadline(arrivals, ttl_minutes)))
    return (status.filter(F.col("required") > 0)
            .select("ts", "cube_id", "seq", "cameras", "required",
                    (F.col("remaining") == 0).cast("double").alias("label")))


def _smoothed(hits: str, total: str, prior: F.Column) -> F.Column:
    return (F.col(hits) + F.lit(PRIOR_WEIGHT) * prior) / (F.col(total) + F.lit(PRIOR_WEIGHT))


def _logit(p: F.Column) -> F.Column:
    clipped = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(clipped / (F.lit(1.0) - clipped))


def completion_probability(requests: DataFrame, arrivals: DataFrame,
                           ttl_minutes: int = DEFAULT_TTL_MINUTES,
                           scoring_hours: int = SCORING_HOURS) -> DataFrame:
    """Score the last ``scoring_hours`` of requests with a model fit on earlier frames.

    Features use only the request itself and training frames: the cube's
    smoothed in-time completion rate, the sum of log in-time delivery rates
    of its needed cameras (the chance that all arrive if they were
    independent) and the log of its camera count.  A distributed logistic
    regression combines them.  Labels and features are stored in the session's
    scratch folder, so each is worked out once.  Columns: ts, cube_id, p; no rows if there is
    nothing to learn from.
    """
    spark = requests.sparkSession
    work = scratch_dir(spark, "completion-model")
    labelled = stored(labelled_requests(requests, arrivals, ttl_minutes), f"{work}/labelled")
    last = requests.select("ts").union(arrivals.select("ts")).agg(F.max("ts")).first()[0]
    if last is None:
        return labelled.filter("false").select("ts", "cube_id", F.lit(0.0).alias("p"))
    in_training = F.col("ts") < F.lit(last) - F.make_dt_interval(F.lit(0), F.lit(scoring_hours))
    train = labelled.filter(in_training)

    cube_rate = (train.groupBy("cube_id").agg(F.sum("label").alias("_hits"),
                                              F.count(F.lit(1)).alias("_n")))
    prior = cube_rate.agg((F.sum("_hits") / F.sum("_n")).alias("_prior"))
    # per camera: needed pairs of training frames and how many arrived in time
    train_pairs = train.select("ts", F.explode(needed_cameras("cameras")).alias("cam_id")).distinct()
    in_time_pairs = (within_deadline(arrivals, ttl_minutes).filter(in_training).select("ts", "cam_id").distinct()
                     .withColumn("_ok", F.lit(1.0)))
    cam_hits = stored(train_pairs.join(in_time_pairs, ["ts", "cam_id"], "left")
                      .groupBy("cam_id").agg(F.sum(F.coalesce("_ok", F.lit(0.0))).alias("_hits"),
                                             F.count(F.lit(1)).alias("_n")), f"{work}/cameras")
    cam_prior = cam_hits.agg((F.sum("_hits") / F.sum("_n")).alias("_cprior"))
    cam_rate = (cam_hits.crossJoin(F.broadcast(cam_prior))
                .select("cam_id", F.log(_smoothed("_hits", "_n", F.col("_cprior"))).alias("_log_rate")))

    needed = labelled.select("ts", "cube_id", F.explode(needed_cameras("cameras")).alias("cam_id"))
    cam_feature = (needed.join(cam_rate, "cam_id", "left").crossJoin(F.broadcast(cam_prior))
                   .groupBy("ts", "cube_id")
                   .agg(F.sum(F.coalesce("_log_rate", F.log("_cprior"))).alias("cam_log_all")))
    features = stored(labelled.crossJoin(F.broadcast(prior))
                      .join(cube_rate, "cube_id", "left")
                      .join(cam_feature, ["ts", "cube_id"], "left")
                      .select("ts", "cube_id", "label", in_training.alias("_train"),
                              _logit(F.coalesce(_smoothed("_hits", "_n", F.col("_prior")),
                                                F.col("_prior"))).alias("cube_logit"),
                              F.coalesce("cam_log_all", F.lit(0.0)).alias("cam_log_all"),
                              F.log(F.col("required").cast("double")).alias("log_required")), f"{work}/features")
    if features.filter("_train").isEmpty():
        return features.filter("false").select("ts", "cube_id", F.lit(0.0).alias("p"))
    assembler = VectorAssembler(inputCols=["cube_logit", "cam_log_all", "log_required"],
                                outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=1e-4)]) \
        .fit(features.filter("_train"))
    scored = model.transform(features.filter(~F.col("_train")))
    return scored.select("ts", "cube_id",
                         vector_to_array("probability")[1].cast("double").alias("p"))


def delay_seconds() -> F.Column:
    """Delivery delay of an arrival in seconds; negative when it came before its frame time."""
    return (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)


def delay_levels(arrivals: DataFrame, prior_rows: int = 30) -> DataFrame:
    """Delay percentiles of first deliveries per camera and hour of day, per camera, and of all.

    Returns cam_id, hour_of_day (null: all day), rows, p50, p90 and p99; the one
    row of all cameras has neither.  Each level is blended with the one above,
    which weighs as much as ``prior_rows`` deliveries, so a camera with few rows
    is judged mostly by what is usual.
    """
    first = (arrivals.filter("cam_id is not null").groupBy("ts", "cam_id")
             .agg(F.min_by("arrived_at", "seq").alias("arrived_at"))
             .select("cam_id", F.hour("ts").alias("hour_of_day"), delay_seconds().alias("delay")))

    def percentiles(*keys: str) -> DataFrame:
        return first.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], 10_000).alias("q"))

    def blended(levels: DataFrame) -> DataFrame:
        q = F.zip_with("q", "_above", lambda a, b: (a * F.col("rows") + b * prior_rows)
                       / (F.col("rows") + prior_rows))
        return levels.withColumn("q", q).drop("_above")

    every = percentiles()
    daily = blended(percentiles("cam_id").withColumn("_above", every.select("q").scalar()))
    hourly = blended(percentiles("cam_id", "hour_of_day")
                     .join(daily.select("cam_id", F.col("q").alias("_above")), "cam_id"))
    return (hourly.unionByName(daily, allowMissingColumns=True).unionByName(every, allowMissingColumns=True)
            .select("cam_id", "hour_of_day", "rows",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]))


def delay_profile(arrivals: DataFrame, prior_rows: int = 30) -> DataFrame:
    """Per camera and hour of day: expected delivery-delay distribution and deadlines.

    The percentiles are those of :func:`delay_levels`.  ``deadline_s`` (p99 plus
    the p50-p90 spread) is a per-camera retention suggestion; ``alert_s`` flags
    deliveries slower than any plausible tail (p99 plus three spreads).
    """
    out = delay_levels(arrivals, prior_rows).filter("hour_of_day is not null")
    spread = F.greatest(F.col("p90") - F.col("p50"), F.lit(0.0))
    return out.select("*", (F.col("p99") + spread).alias("deadline_s"),
                      (F.col("p99") + F.lit(3.0) * spread).alias("alert_s"))
