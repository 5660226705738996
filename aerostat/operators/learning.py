"""Models learned from the week's data with Spark ML and DataFrame aggregates.

Training and scoring are distributed Spark ML pipelines; the only values that
reach the driver are model parameters and a few validation scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.geo import unit_vector_km
from aerostat.operators.listing import KEY, airborne, distinct_rows
from aerostat.operators.schedule import departure_delays
from aerostat.session import require_checkpoint_dir

_CATEGORIES = ["airline_icao", "origin_airport_name", "aircraft_model"]


def delay_examples(flights: DataFrame) -> DataFrame:
    """One example per flight: features, delay in minutes and the held-out flag.

    Flights whose id ends in '0' or '1' are held out from training.
    """
    return departure_delays(flights).select(
        "flight_id",
        *_CATEGORIES,
        F.floor(F.pmod(F.col("time_details_scheduled_departure"), F.lit(86400)) / 3600).cast("double").alias("hour"),
        (F.col("delay_seconds") / 60.0).alias("delay_minutes"),
        F.substring("flight_id", -1, 1).isin("0", "1").alias("held_out"),
    )


def _mae(scored: DataFrame, prediction) -> float:
    v = scored.agg(F.avg(F.abs(F.col("delay_minutes") - prediction))).first()[0]
    return float("inf") if v is None else v


def _median(col: str, accuracy: int = 10_000):
    return F.percentile_approx(col, 0.5, accuracy)


class MedianEffects:
    """Backfitted median effects: base + effect(feature 1) + effect(feature 2) + ...

    Each effect is the median residual of a feature value, shrunk toward 0 by
    n / (n + shrink) so rare values barely move the prediction.  Medians are
    approximate quantile summaries, combined map-side, so a huge airline never
    gathers its rows in one task.
    """

    def __init__(self, features: list[str], shrink: float = 10.0):
        self.features = features
        self.shrink = shrink
        self.base: float | None = None
        self.effects: dict[str, DataFrame] = {}

    def fit(self, train: DataFrame, label: str) -> MedianEffects:
        self.base = train.agg(_median(label)).first()[0]
        resid = train.withColumn("_r", F.col(label) - F.lit(self.base))
        for feat in self.features:
            eff = resid.groupBy(feat).agg(_median("_r").alias("_m"), F.count("*").alias("_n")).select(
                feat, (F.col("_m") * F.col("_n") / (F.col("_n") + F.lit(self.shrink))).alias(f"_eff_{feat}")
            ).checkpoint()
            self.effects[feat] = eff
            resid = resid.join(eff, feat, "left").withColumn(
                "_r", F.col("_r") - F.coalesce(F.col(f"_eff_{feat}"), F.lit(0.0))
            ).drop(f"_eff_{feat}")
        return self

    def predict(self, df: DataFrame, out: str) -> DataFrame:
        pred = F.lit(self.base)
        for feat, eff in self.effects.items():
            df = df.join(eff, feat, "left")
            pred = pred + F.coalesce(F.col(f"_eff_{feat}"), F.lit(0.0))
        return df.withColumn(out, pred).drop(*[f"_eff_{f}" for f in self.effects])


def departure_delay_model(flights: DataFrame) -> DataFrame:
    """Predict each flight's departure delay from airline, origin, model and scheduled hour.

    Candidate models (the training median alone; median effects of the
    scheduled hour and airline; and of all four features) are
    fitted on four fifths of the training flights and scored on the last
    fifth; the best is refitted on all training flights and scores every
    flight.  The median alone is always a candidate, so the choice never
    prefers a model that validates worse than the constant.
    """
    require_checkpoint_dir(flights.sparkSession)
    examples = delay_examples(flights).checkpoint()
    train = examples.where(~F.col("held_out"))
    if train.limit(1).count() == 0:
        return examples.select("flight_id", "held_out", F.lit(None).cast("double").alias("predicted_delay_minutes"))
    fold = F.abs(F.hash("flight_id")) % 5 == 0
    fit_part, check_part = train.where(~fold).checkpoint(), train.where(fold).checkpoint()
    order = ["hour", "airline_icao", "aircraft_model", "origin_airport_name"]
    candidates = [[], order[:2], order]
    best, best_mae = [], float("inf")
    if fit_part.limit(1).count() and check_part.limit(1).count():
        for feats in candidates:
            model = MedianEffects(feats).fit(fit_part, "delay_minutes")
            mae = _mae(model.predict(check_part, "_p"), F.col("_p"))
            if mae < best_mae - 1e-12:
                best, best_mae = feats, mae
    model = MedianEffects(best).fit(train, "delay_minutes")
    return model.predict(examples, "predicted_delay_minutes").select(
        "flight_id", "held_out", "predicted_delay_minutes"
    )


_GROUND_FEATURES = ["altitude", "ground_speed", "vertical_speed"]


def on_ground_imputation(listing: DataFrame, seed: int = 7) -> DataFrame:
    """Learn the on-ground flag from altitude and speeds and predict it for every listing row.

    Rows with a 0/1 flag are examples; those whose flight id ends in 'f' are
    held out.  A decision tree is trained on the rest; missing feature values
    are encoded as -1 with a presence indicator so the tree can split on them.
    """
    rows = distinct_rows(listing).select(*KEY, "on_ground", *_GROUND_FEATURES)
    feats = []
    for c in _GROUND_FEATURES:
        rows = rows.withColumn(f"_{c}", F.coalesce(F.col(c).cast("double"), F.lit(-1.0))).withColumn(
            f"_{c}_known", F.col(c).isNotNull().cast("double")
        )
        feats += [f"_{c}", f"_{c}_known"]
    rows = rows.withColumn("_label", F.col("on_ground").cast("double"))
    train = rows.where(F.col("on_ground").isin(0, 1) & ~F.col("flight_id").endswith("f"))
    if train.limit(1).count() == 0:
        # Nothing to learn from: every row is returned without a prediction.
        return rows.select(
            *KEY, F.col("on_ground").isNotNull().alias("labelled"), F.lit(None).cast("int").alias("predicted_on_ground")
        )
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="_features"),
        DecisionTreeClassifier(featuresCol="_features", labelCol="_label", maxDepth=6, seed=seed),
    ]).fit(train)
    return model.transform(rows).select(
        *KEY,
        F.col("on_ground").isNotNull().alias("labelled"),
        F.col("prediction").cast("int").alias("predicted_on_ground"),
    )


def airspace_position_clusters(listing: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """Fifty spatial clusters of the week's airborne positions, one row per cluster.

    Positions are clustered as Earth-centred x, y, z (km) so clusters are not
    cut at the antimeridian; each cluster reports its centre, the number of
    positions and distinct flights, and its mean distance to the centre.
    """
    rows = distinct_rows(listing.where(airborne())).select(*KEY, "latitude", "longitude")
    x, y, z = unit_vector_km("latitude", "longitude")
    pts = rows.select("flight_id", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    vec = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_features").transform(pts)
    if vec.limit(1).count() == 0:
        return rows.sparkSession.createDataFrame(
            [], "cluster_id int, center_lat double, center_lng double, positions bigint, flights bigint"
        )
    model = KMeans(featuresCol="_features", predictionCol="cluster_id", k=k, seed=seed, maxIter=20).fit(vec)
    scored = model.transform(vec)
    r = F.sqrt(F.avg("_x") ** 2 + F.avg("_y") ** 2 + F.avg("_z") ** 2)
    return scored.groupBy("cluster_id").agg(
        F.count("*").alias("positions"),
        F.countDistinct("flight_id").alias("flights"),
        F.degrees(F.asin(F.avg("_z") / r)).alias("center_lat"),
        F.degrees(F.atan2(F.avg("_y"), F.avg("_x"))).alias("center_lng"),
    ).select(F.col("cluster_id").cast("int").alias("cluster_id"), "center_lat", "center_lng", "positions", "flights")
