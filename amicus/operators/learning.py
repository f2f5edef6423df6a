"""Learned models: star-rating prediction and friendship link prediction.

Rating prediction fits a biased baseline, stars ~ mu + b_user + b_business, by alternating
regularised least squares: each half-step is one grouped aggregation over the training reviews
(sum of residuals / (count + lambda)), so the fit is a handful of shuffles whatever the data
size, and a business holding a tenth of the reviews is one partially aggregated group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators.rating_cells import RatingCells
from amicus.session import RoundTables


def held_out(reviews: DataFrame) -> DataFrame:
    """Held-out reviews: review_id ends in a decimal digit."""
    return reviews.where(F.col("review_id").rlike("[0-9]$"))


def training(reviews: DataFrame) -> DataFrame:
    """Training reviews: every review that is not held out."""
    return reviews.where(~F.col("review_id").rlike("[0-9]$"))


@dataclass
class BiasModel:
    """A fitted biased baseline: global mean and per-user and per-business offsets."""

    mean: float
    user_bias: DataFrame
    business_bias: DataFrame

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``prediction``; unseen users or businesses contribute no offset."""
        return (
            reviews.join(self.user_bias, "user_id", "left")
            .join(self.business_bias, "business_id", "left")
            .withColumn(
                "prediction",
                F.lit(self.mean) + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_business", F.lit(0.0)),
            )
            .drop("b_user", "b_business")
        )

    def save(self, path: str) -> None:
        """Write the model as two parquet tables and a one-row mean table."""
        spark = self.user_bias.sparkSession
        self.user_bias.write.mode("overwrite").parquet(f"{path}/user_bias")
        self.business_bias.write.mode("overwrite").parquet(f"{path}/business_bias")
        spark.createDataFrame([(self.mean,)], "mean double").write.mode("overwrite").parquet(f"{path}/mean")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        mean = spark.read.parquet(f"{path}/mean").first()["mean"]
        return cls(mean, spark.read.parquet(f"{path}/user_bias"), spark.read.parquet(f"{path}/business_bias"))


def fit_bias_model(
    train: DataFrame, user_reg: float = 5.0, business_reg: float = 5.0, rounds: int = 8
) -> BiasModel:
    """Alternating regularised least squares for mu + b_user + b_business."""
    spark = train.sparkSession
    rows = train.select("user_id", "business_id", "stars")
    mean = rows.agg(F.avg("stars")).first()[0]
    if mean is None:
        empty_u = spark.createDataFrame([], "user_id string, b_user double")
        empty_b = spark.createDataFrame([], "business_id string, b_business double")
        return BiasModel(0.0, empty_u, empty_b)
    with RoundTables(spark, "bias-model") as tables:
        cells = RatingCells.of(rows, tables)

        def offsets(rated: DataFrame, known: DataFrame, by: str, of: str, reg: float) -> DataFrame:
            """What the ratings of each ``of`` leave over on average, once those of ``by`` are taken off."""
            left = F.col("stars") - F.col("n") * (F.lit(mean) + F.col(f"b_{by}"))
            sums = rated.join(known, f"{by}_no").groupBy(f"{of}_no").agg(F.sum(left).alias("r"), F.sum("n").alias("n"))
            return tables.cut(sums.select(f"{of}_no", (F.col("r") / (F.col("n") + F.lit(reg))).alias(f"b_{of}")))

        user_bias = tables.cut(cells.users.select("user_no", F.lit(0.0).alias("b_user")))
        business_bias = None
        for _ in range(rounds):
            business_bias = offsets(cells.by_user, user_bias, "user", "business", business_reg)
            user_bias = offsets(cells.by_business, business_bias, "business", "user", user_reg)
        user_bias = user_bias.join(cells.users, "user_no").select("user_id", "b_user")
        business_bias = business_bias.join(cells.businesses, "business_no").select("business_id", "b_business")
        model_root = tables.root + "-model"
        model = BiasModel(mean, user_bias, business_bias)
        model.save(model_root)
    return BiasModel.load(spark, model_root)


def business_mean_baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Baseline prediction: the business's mean training stars, else the overall training mean."""
    mean = train.agg(F.avg("stars")).first()[0] or 0.0
    per_business = train.groupBy("business_id").agg(F.avg("stars").alias("baseline"))
    return rows.join(per_business, "business_id", "left").withColumn(
        "baseline", F.coalesce("baseline", F.lit(mean))
    )


def rmse_report(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """One row: held-out RMSE of the model and of the business-mean baseline, and their ratio."""
    scored = business_mean_baseline(train, predictions)
    return scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("stars")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("baseline") - F.col("stars")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("n_held_out"),
    ).withColumn("ratio", F.col("rmse") / F.col("baseline_rmse"))


# --------------------------------------------------------------------------- link prediction

LINK_FEATURES = ["log_mutual", "jaccard", "log_degree_min", "log_degree_max"]


def stranger_pairs(users: DataFrame) -> DataFrame:
    """About one random pair of different users per user, smaller id first.

    Every user draws one slot as a left end and one as a right end, out of as many slots as there
    are users; ends that share a slot meet. So no pair is likelier than another, and no step lists
    more than a few pairs a slot.
    """
    slots = F.lit(max(users.count(), 1))
    left = users.select(F.col("user_id").alias("x"), F.pmod(F.xxhash64("user_id", F.lit(1)), slots).alias("slot"))
    right = users.select(F.col("user_id").alias("y"), F.pmod(F.xxhash64("user_id", F.lit(2)), slots).alias("slot"))
    return (
        left.join(right, "slot")
        .where("x <> y")
        .select(F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"))
        .distinct()
    )


def link_examples(
    users: DataFrame, pairs_before: DataFrame, edges_before: DataFrame, changes: DataFrame
) -> DataFrame:
    """Pairs who were not friends at first, with features of the graph then and what became of them.

    Label 1: the changes made them friends. Label 0: the changes left them apart, or they are
    random strangers whom no change names. Features are common friends (found through the end with
    fewer friends), the Jaccard overlap and both degrees.
    """
    from amicus.operators.changes import change_state
    from amicus.operators.graph import degrees
    from amicus.operators.mutual import mutual_friend_counts

    changed = change_state(changes).select("user_a", "user_b", F.col("is_friend").cast("double").alias("label"))
    untouched = stranger_pairs(users).join(changed, ["user_a", "user_b"], "left_anti")
    pairs = changed.unionByName(untouched.withColumn("label", F.lit(0.0))).join(
        pairs_before, ["user_a", "user_b"], "left_anti"
    )
    common = mutual_friend_counts(pairs.select("user_a", "user_b"), edges_before)
    deg = degrees(edges_before)
    da = F.coalesce(F.col("da"), F.lit(0))
    db = F.coalesce(F.col("db"), F.lit(0))
    either = da + db - F.col("n_mutual")
    return (
        pairs.join(common, ["user_a", "user_b"])
        .join(deg.withColumnRenamed("user_id", "user_a").withColumnRenamed("degree", "da"), "user_a", "left")
        .join(deg.withColumnRenamed("user_id", "user_b").withColumnRenamed("degree", "db"), "user_b", "left")
        .select(
            "user_a",
            "user_b",
            "label",
            "n_mutual",
            F.log1p("n_mutual").alias("log_mutual"),
            F.when(either > 0, F.col("n_mutual") / either).otherwise(0.0).alias("jaccard"),
            F.log1p(F.least(da, db)).alias("log_degree_min"),
            F.log1p(F.greatest(da, db)).alias("log_degree_max"),
        )
    )


def is_held_out_pair(seed: int = 7) -> Column:
    """Whether a pair is among the fifth, chosen by hash, that only measures the model."""
    return F.pmod(F.xxhash64("user_a", "user_b", F.lit(seed)), F.lit(10)) >= 8


def fit_link_model(examples: DataFrame):
    """Logistic regression on the pair features, with its AUC on the held-out pairs."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    train = examples.where(~is_held_out_pair())
    test = examples.where(is_held_out_pair())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=LINK_FEATURES, outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return model, auc
