"""Learned models over the racing feeds, trained and scored with Spark MLlib.

Each predicting model trains on earlier seasons and scores later ones, so its quality
is measured on held-out data; ``driver_car_effects`` explains all results instead.  Categories whose number grows with the data
(constructors, circuits, drivers) enter predictions as smoothed target means rather than
one-hot vectors; per-driver and per-constructor history comes from grouped
aggregates of the previous season, never from a window over a driver's
whole career.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratal.functions.text import NA_TOKEN
from stratal.operators.effects import additive_effects
from stratal.operators.encoding import target_encode
from stratal.operators.graph import connected_components
from stratal.plans.racing.analyses import distinct_laps, unique_results
from stratal.session import checkpoint_root

SPLIT_YEAR = 2014


def _split(df: DataFrame, split_year: int) -> tuple[DataFrame, DataFrame]:
    return df.where(F.col("year") <= split_year), df.where(F.col("year") > split_year)


def dnf_risk(results: DataFrame, races: DataFrame, qualifying: DataFrame,
             split_year: int = SPLIT_YEAR) -> DataFrame:
    """Probability that an entry is not classified, for every entry of the held-out seasons.

    Label: finishing position NULL or ``\\N``.  Features: grid slot, pit-lane
    start, season, qualifying place (grid when missing), and the training
    DNF rates of the constructor and the circuit.  Logistic regression.
    Returns resultId, year, dnf (0/1), dnf_probability.
    """
    q = (qualifying.where(F.col("position").isNotNull())
         .groupBy("raceId", "driverId").agg(F.min("position").alias("q_pos")))
    rows = (unique_results(results)
            .join(races.select("raceId", "year", "circuitId"), "raceId")
            .join(q, ["raceId", "driverId"], "left")
            .select("resultId", "year", "constructorId", "circuitId",
                    F.col("grid").cast("double").alias("grid"),
                    (F.col("grid") == 0).cast("double").alias("pit_start"),
                    F.coalesce(F.col("q_pos"), F.col("grid")).cast("double").alias("q_pos"),
                    (F.col("position").isNull() | (F.col("position") == F.lit(NA_TOKEN)))
                    .cast("double").alias("dnf")))
    train, test = _split(rows, split_year)
    train, test = target_encode(train, [train, test], "constructorId", "dnf", "constructor_rate")
    train, test = target_encode(train, [train, test], "circuitId", "dnf", "circuit_rate")
    features = ["grid", "pit_start", "q_pos", "year", "constructor_rate", "circuit_rate"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="dnf", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train.withColumn("year", F.col("year").cast("double")))
    scored = model.transform(test.withColumn("year", F.col("year").cast("double")))
    return scored.select("resultId", F.col("year").cast("int").alias("year"), F.col("dnf").cast("int").alias("dnf"),
                         vector_to_array("probability")[1].alias("dnf_probability"))


def finish_position(results: DataFrame, qualifying: DataFrame, races: DataFrame,
                    split_year: int = SPLIT_YEAR) -> DataFrame:
    """Predicted finishing order for every entry of the held-out seasons.

    Features: grid slot, qualifying place, and the driver's and the
    constructor's mean finishing order and entry count in the previous
    season.  Linear regression.  Returns resultId, year, position_order,
    predicted_order.
    """
    base = unique_results(results).join(races.select("raceId", "year"), "raceId")
    q = (qualifying.where(F.col("position").isNotNull())
         .groupBy("raceId", "driverId").agg(F.min("position").alias("q_pos")))

    def previous(key: str, prefix: str) -> DataFrame:
        season = base.groupBy(key, "year").agg(F.avg("positionOrder").alias(f"{prefix}_prev_mean"),
                                               F.count(F.lit(1)).alias(f"{prefix}_prev_entries"))
        return season.withColumn("year", F.col("year") + 1)

    rows = (base.join(q, ["raceId", "driverId"], "left")
            .join(previous("driverId", "driver"), ["driverId", "year"], "left")
            .join(previous("constructorId", "team"), ["constructorId", "year"], "left"))
    mean_order = F.lit(10.0)
    rows = rows.select(
        "resultId", "year", F.col("positionOrder").cast("double").alias("position_order"),
        F.col("grid").cast("double").alias("grid"),
        (F.col("grid") == 0).cast("double").alias("pit_start"),
        F.coalesce(F.col("q_pos"), F.col("grid")).cast("double").alias("q_pos"),
        F.coalesce(F.col("driver_prev_mean"), mean_order).alias("driver_prev_mean"),
        F.coalesce(F.col("driver_prev_entries"), F.lit(0)).cast("double").alias("driver_prev_entries"),
        F.coalesce(F.col("team_prev_mean"), mean_order).alias("team_prev_mean"),
        F.coalesce(F.col("team_prev_entries"), F.lit(0)).cast("double").alias("team_prev_entries"))
    train, test = _split(rows, split_year)
    features = ["grid", "pit_start", "q_pos", "driver_prev_mean", "driver_prev_entries",
                "team_prev_mean", "team_prev_entries"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="position_order", regParam=0.01),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("resultId", F.col("year").cast("int").alias("year"),
                                        "position_order", F.col("prediction").alias("predicted_order"))


def pace_clusters(lap_times: DataFrame, results: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster drivers by lap-time profile relative to race pace (k-means).

    Per race and driver, the median lap relative to the race's median lap;
    per driver, the mean and spread of that ratio, the share of races within
    1% of race pace, the number of races, and the driver's share of finishes
    among their results.  Returns driverId, cluster and the profile columns.
    """
    laps = distinct_laps(lap_times).where(F.col("milliseconds").isNotNull())
    per_car = laps.groupBy("raceId", "driverId").agg(F.median("milliseconds").alias("car_ms"))
    per_race = laps.groupBy("raceId").agg(F.median("milliseconds").alias("race_ms"))
    rel = per_car.join(per_race, "raceId").select(
        "driverId", (F.col("car_ms") / F.col("race_ms")).alias("rel"))
    finishes = unique_results(results).groupBy("driverId").agg(
        F.avg(F.col("position").rlike(r"^[0-9]+$").cast("double")).alias("finish_share"))
    profile = rel.groupBy("driverId").agg(
        F.avg("rel").alias("mean_rel_pace"),
        F.coalesce(F.stddev_samp("rel"), F.lit(0.0)).alias("spread_rel_pace"),
        F.avg((F.col("rel") <= 1.01).cast("double")).alias("share_near_pace"),
        F.count(F.lit(1)).cast("double").alias("races"))
    checkpoint_root(lap_times.sparkSession)
    # Scaling, clustering and the result each read the profiles, which take several passes over the laps.
    profile = profile.join(finishes, "driverId", "left").fillna({"finish_share": 0.0}).checkpoint()
    features = ["mean_rel_pace", "spread_rel_pace", "share_near_pace", "races", "finish_share"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(profile)
    return model.transform(profile).select("driverId", F.col("cluster").cast("int").alias("cluster"), *features)


def driver_car_effects(results: DataFrame) -> DataFrame:
    """The finishing place to expect from each driver in an average car, and from each constructor.

    A driver's and a constructor's value add up to the place; a least-squares fit on the mean place of every
    driver and constructor pair, weighted by its results, makes the squared error over all results least.  Only drivers and
    constructors that results connect can be compared, so the constructors of each connected group average to zero.
    Returns entity_type, entity_id, expected_order, entries.  Results without a driver, constructor or place are left out.
    """
    spark = results.sparkSession
    checkpoint_root(spark)
    ids = ["driverId", "constructorId"]
    pairs = (unique_results(results, *ids, "positionOrder").dropna(subset=[*ids, "positionOrder"]).groupBy(*ids)
             .agg(F.count(F.lit(1)).alias("entries"), F.avg("positionOrder").alias("place")).checkpoint())
    overall = pairs.agg(F.sum(F.col("entries") * F.col("place")) / F.sum("entries")).first()[0]
    if overall is None:
        return spark.createDataFrame([], "entity_type string, entity_id bigint, expected_order double, entries bigint")

    cars = (additive_effects(pairs.select(F.col("driverId").cast("long").alias("a"), F.col("constructorId").cast("long").alias("b"),
                                          F.col("entries").alias("n"), F.col("place").alias("value")))
            .select(F.col("b").alias("constructorId"), F.col("n").alias("weight"), "effect"))
    # Even numbers stand for drivers and odd ones for constructors, as vertices of one graph.
    links = pairs.select((2 * F.col("driverId")).alias("src"), (2 * F.col("constructorId") + 1).alias("dst"))
    drivers = pairs.join(cars, "constructorId").groupBy("driverId").agg(
        F.sum("entries").alias("entries"), (F.sum(F.col("entries") * (F.col("place") - F.col("effect"))) / F.sum("entries")).alias("effect"))
    effects = (drivers.select((2 * F.col("driverId")).alias("id"), "effect", "entries")
               .unionByName(cars.select((2 * F.col("constructorId") + 1).alias("id"), "effect", F.col("weight").alias("entries"))))
    is_car = F.col("id") % 2 != 0
    entities = effects.join(connected_components(effects, links), "id")
    level = entities.where(is_car).groupBy("component").agg(
        (F.sum(F.col("effect") * F.col("entries")) / F.sum("entries")).alias("level"))
    expected = F.when(is_car, F.col("effect") - F.col("level") + overall).otherwise(F.col("effect") + F.col("level"))
    return entities.join(level, "component").select(
        F.when(is_car, "constructor").otherwise("driver").alias("entity_type"),
        F.floor(F.col("id") / 2).alias("entity_id"), expected.alias("expected_order"), "entries")
