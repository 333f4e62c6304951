"""Labelled digit vectors: ingest, vector statistics, nearest neighbours and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.neighbors import knn_join
from tessera.session import run_dir
from tessera.sources.tables import read_digits

DIM = 784
SIDE = 28
LABELS = list(range(10))
K = 4


# --------------------------------------------------------------------------- ingest

def well_formed_reason() -> Column:
    px = F.col("pixels")
    in_range = F.forall(px, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= 0) & (x <= 255))
    return (F.when(px.isNull(), "missing_pixels")
            .when(F.size(px) != DIM, "wrong_length")
            .when(~in_range, "bad_pixel_value")
            .when(~F.col("label").between(0, 9) | F.col("label").isNull(), "bad_label")
            .when(~F.col("split").isin("train", "test") | F.col("split").isNull(), "bad_split"))


def ingest_digits(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    staged = raw.withColumn("reason", well_formed_reason())
    good = staged.where(F.col("reason").isNull()).select("vec_id", "split", "label", "pixels")
    return good, staged.where(F.col("reason").isNotNull())


def well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_digits(read_digits(spark, data_dir))[0]


def digits_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed 784-value labelled vectors written as a table; the rest quarantined with a reason."""
    good, bad = ingest_digits(read_digits(spark, data_dir))
    out = run_dir(spark, "digits_ingest")
    good.write.mode("errorifexists").partitionBy("split").parquet(out + "/vectors")
    bad.write.mode("errorifexists").parquet(out + "/quarantine")
    return spark.read.parquet(out + "/vectors").select("vec_id", "split", "label", "pixels")


def split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


# --------------------------------------------------------------------------- vector statistics

def digit_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, min, max and mean of each pixel position over the training vectors."""
    train = split(well_formed(spark, data_dir), "train")
    cells = train.select(F.posexplode("pixels").alias("position", "v"))
    return cells.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.sum("v").alias("sum"), F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"))


def digit_vector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, sum, min and max of every stored vector, malformed ones included."""
    raw = read_digits(spark, data_dir)
    vals = F.filter("pixels", lambda x: x.isNotNull())
    has = F.size(vals) > 0
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return raw.select(
        "vec_id",
        F.when(F.col("pixels").isNotNull(), F.size("pixels")).cast("int").alias("length"),
        F.when(has, total).alias("sum"),
        F.when(has, F.array_min(vals)).alias("min"),
        F.when(has, F.array_max(vals)).alias("max"))


def reshape(c: str = "pixels", width: int = SIDE) -> Column:
    """Flat row-major vector -> array of rows of ``width`` values."""
    n_rows = F.size(c) / width
    return F.transform(F.sequence(F.lit(0), n_rows.cast("int") - 1),
                       lambda r: F.slice(c, r * width + 1, width))


def digit_vector_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 300th value and the last ten of each well-formed pixel vector."""
    return well_formed(spark, data_dir).select(
        "vec_id", F.col("pixels")[299].alias("value_300"), F.slice("pixels", -10, 10).alias("last_ten"))


def digit_image_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flat vector as a 28 x 28 row-major image."""
    return well_formed(spark, data_dir).select("vec_id", "label", reshape().alias("image"))


# --------------------------------------------------------------------------- nearest neighbours

def neighbours(digits: DataFrame, k: int = K) -> DataFrame:
    train, test = split(digits, "train"), split(digits, "test")
    nn = knn_join(test, train, k)
    labels = train.select(F.col("vec_id").alias("cand_id"), F.col("label").alias("train_label"))
    return nn.join(labels, "cand_id").select(
        F.col("query_id").alias("test_id"), "rank", F.col("cand_id").alias("train_id"), "train_label", "distance")


def vote(nn: DataFrame, test: DataFrame) -> DataFrame:
    """Most frequent neighbour label, ties to the smallest label."""
    counts = nn.groupBy("test_id", "train_label").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("test_id").agg(F.max(F.struct("_n", (-F.col("train_label")).alias("_neg"))).alias("_b"))
    pred = best.select("test_id", (-F.col("_b._neg")).cast("int").alias("prediction"))
    return test.select(F.col("vec_id").alias("test_id"), "label").join(pred, "test_id")


def digit_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four nearest training vectors of every test vector (Euclidean, ties by id)."""
    return neighbours(well_formed(spark, data_dir))


def knn_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    digits = well_formed(spark, data_dir)
    nn = neighbours(digits)
    return nn, vote(nn, split(digits, "test"))


def digit_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each test vector by an unweighted vote of its four nearest neighbours."""
    return knn_predictions(spark, data_dir)[1]


def error_rate(pred: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    errors = F.count_if(F.col("prediction") != F.col("label"))
    return pred.agg(n.alias("n_test"), errors.alias("n_errors"),
                    (1 - errors / n).alias("accuracy"), (errors / n).alias("error_rate"))


def confusion(pred: DataFrame) -> DataFrame:
    spark = pred.sparkSession
    grid = spark.createDataFrame([(i, j) for i in LABELS for j in LABELS], "label int, prediction int")
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def most_confused(conf: DataFrame) -> DataFrame:
    """The i < j with the largest C[i,j] + C[j,i]; ties to the largest i, then largest j."""
    pair = conf.where(F.col("label") != F.col("prediction")).groupBy(
        F.least("label", "prediction").alias("label_i"), F.greatest("label", "prediction").alias("label_j")
    ).agg(F.sum("n").alias("n"))
    return pair.orderBy(F.desc("n"), F.desc("label_i"), F.desc("label_j")).limit(1).select(
        F.col("label_i").cast("int"), F.col("label_j").cast("int"), F.col("n").cast("long"))


def knn_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error rate of the nearest-neighbour vote."""
    return error_rate(digit_knn_classify(spark, data_dir))


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test vectors by true and predicted label, all 100 cells."""
    return confusion(digit_knn_classify(spark, data_dir))


def knn_most_confused_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label pair the nearest-neighbour vote confuses most, in either direction."""
    return most_confused(confusion(digit_knn_classify(spark, data_dir)))


def misclassified_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every wrongly classified test vector, for inspection."""
    nn, pred = knn_predictions(spark, data_dir)
    wrong = pred.where(F.col("prediction") != F.col("label"))
    return wrong.join(nn, "test_id").select(
        "test_id", "label", "prediction", "rank", "train_id", "train_label", "distance")


# --------------------------------------------------------------------------- naive Bayes

def gaussian_nb(train: DataFrame, test: DataFrame) -> DataFrame:
    """Gaussian naive Bayes with per-class means and population variances, as built-in expressions.

    The model is classes x dimensions numbers; scoring pairs every test row with every
    class (a generator over the ten classes) and keeps the best log-likelihood.
    """
    n_train = train.count()  # without training rows there is no class, and no prediction
    cells = train.select("label", F.posexplode("pixels").alias("pos", "v"))
    stats = cells.groupBy("label", "pos").agg(F.avg("v").alias("m"), F.var_pop("v").alias("var"))
    eps = cells.groupBy("pos").agg(F.var_pop("v").alias("var")).agg(F.max("var")).first()[0] or 0.0
    eps *= 1e-9
    model = (stats.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "m", "var"))).alias("_s"))
             .join(train.groupBy("label").agg((F.count(F.lit(1)) / n_train).alias("prior")), "label")
             .select(F.col("label").alias("class"), F.log("prior").alias("log_prior"),
                     F.transform("_s", lambda s: s["m"]).alias("mean"),
                     F.transform("_s", lambda s: s["var"] + F.lit(eps)).alias("var")))
    model = F.broadcast(model)  # at most one row per class: ten rows
    scored = (test.select(F.col("vec_id").alias("test_id"), "label", "pixels")
              .withColumn("class", F.explode(F.array(*[F.lit(c) for c in LABELS])))
              .join(model, "class"))
    terms = F.zip_with(F.arrays_zip("pixels", "mean"), "var", lambda xm, v:
                       F.log(F.lit(2 * 3.141592653589793) * v) / 2
                       + (xm["pixels"] - xm["mean"]) * (xm["pixels"] - xm["mean"]) / (2 * v))
    ll = F.col("log_prior") - F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)
    scored = scored.withColumn("_ll", ll)
    best = scored.groupBy("test_id", "label").agg(F.max(F.struct("_ll", (-F.col("class")).alias("_neg"))).alias("_b"))
    return best.select("test_id", "label", (-F.col("_b._neg")).cast("int").alias("prediction"))


def digit_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes predictions for the test vectors."""
    digits = well_formed(spark, data_dir)
    return gaussian_nb(split(digits, "train"), split(digits, "test"))


# --------------------------------------------------------------------------- linear models

PIXEL_SCALE = 255.0


def _features(df: DataFrame) -> DataFrame:
    # Pixels are divided by 255 for the solver. With the penalty divided by 255^2 this is
    # the same optimisation problem as on raw pixels (w.x = (255 w).(x / 255)), only
    # better conditioned.
    scaled = F.transform("pixels", lambda x: x / PIXEL_SCALE)
    return df.select(F.col("label").cast("double").alias("target"), array_to_vector(scaled).alias("features"))


def _one_vs_rest(base, train: DataFrame, test: DataFrame) -> DataFrame:
    ovr = OneVsRest(classifier=base, labelCol="target", featuresCol="features", parallelism=len(LABELS))
    models = ovr.fit(_features(train)).models
    # Only the weights travel to the tasks. The fitted models also hold their training state, which can't always be sent.
    weights = np.stack([model.coefficients.toArray() for model in models])
    intercepts = np.array([model.intercept for model in models])

    @F.arrow_udf("int")
    def best_label(pixels: pa.Array) -> pa.Array:
        flat = pixels.flatten().to_numpy(zero_copy_only=False) / PIXEL_SCALE
        scores = flat.reshape(len(pixels), weights.shape[1]) @ weights.T + intercepts
        return pa.array(scores.argmax(axis=1).astype(np.int32))

    return test.select(F.col("vec_id").alias("test_id"), "label", best_label("pixels").alias("prediction"))


def _penalty(train: DataFrame, c: float) -> float:
    """sklearn-style C as Spark's regParam (1 / (C n)), moved to the scaled pixel space."""
    return 1.0 / (c * max(train.count(), 1)) / (PIXEL_SCALE * PIXEL_SCALE)


def linear_svm(train: DataFrame, test: DataFrame, c: float = 1.0) -> DataFrame:
    """One hinge-loss classifier per label against the rest; the highest score wins."""
    base = LinearSVC(regParam=_penalty(train, c), standardization=False, maxIter=100)
    return _one_vs_rest(base, train, test)


def logistic(train: DataFrame, test: DataFrame, c: float = 1.0) -> DataFrame:
    """L2-penalised logistic model per label against the rest; the most probable label wins."""
    base = LogisticRegression(regParam=_penalty(train, c), elasticNetParam=0.0,
                              standardization=False, maxIter=100, family="binomial")
    return _one_vs_rest(base, train, test)


def digit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest linear SVM predictions for the test vectors."""
    digits = well_formed(spark, data_dir)
    return linear_svm(split(digits, "train"), split(digits, "test"))


def digit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest L2 logistic regression predictions for the test vectors."""
    digits = well_formed(spark, data_dir)
    return logistic(split(digits, "train"), split(digits, "test"))


def digit_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three classifiers, write their predictions, report error rate and worst pair."""
    digits = well_formed(spark, data_dir)
    train, test = split(digits, "train"), split(digits, "test")
    out = run_dir(spark, "digit_classifier_comparison")
    rows = []
    for name, fit in (("naive_bayes", gaussian_nb), ("linear_svm", linear_svm), ("logistic", logistic)):
        fit(train, test).write.mode("errorifexists").parquet(f"{out}/predictions/model={name}")
    preds = spark.read.parquet(out + "/predictions")
    for name in ("naive_bayes", "linear_svm", "logistic"):
        p = preds.where(F.col("model") == name)
        err = error_rate(p).select(F.lit(name).alias("model"), "n_test", "error_rate")
        pair = most_confused(confusion(p)).select(F.lit(name).alias("model"), "label_i", "label_j",
                                                   F.col("n").alias("pair_errors"))
        rows.append(err.join(pair, "model", "left"))
    result = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return result.select("model", "n_test", "error_rate", "label_i", "label_j", "pair_errors")
