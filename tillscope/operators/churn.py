"""Churn features, labels, the stratified split and the churn forest.

The label is a threshold on recency (silent for more than ``churn_days``),
while the recency score is one of the features, so the label leaks into the
features: a high AUC here measures that leak, not forecasting skill. The
feature list is an argument so a caller can drop the leaking column.

Purchase statistics are per line (``total_transactions`` counts lines and
``avg_order_value`` is a per-line mean), unlike the per-invoice mean of the
overview report.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.money import exact
from tillscope.operators import forest
from tillscope.operators.evaluation import classification_report, roc_auc
from tillscope.operators.ranking import with_row_index
from tillscope.schema import CHURN_FEATURES, SCORED_RFM_COLUMNS
from tillscope.session import materialize, scratch_path

CHURN_DAYS = 90
TEST_FRACTION = 0.2
SEED = 42
TREES = 200
# Spark caps tree depth at 30; trees are grown until pure or this deep.
MAX_DEPTH = 30
FEATURES_PER_SPLIT = "2"
MAX_BINS = 256
# Memory per executor for node statistics: more nodes split per pass over the data.
NODE_STATS_MB = 1024
# Training customers in a partition, about.
TRAINING_ROWS = 100_000
# A forest learns from at most about this many customers, a fixed sample with the classes in proportion. Its
# trees grow with the customers they learn from and are held in the driver's memory.
MOST_TRAINING_CUSTOMERS = 100_000
SWEEP_DAYS = (30, 60, 90, 120, 150, 180)


def purchase_stats(clean: DataFrame) -> DataFrame:
    """Per customer: numbered lines, mean line total and distinct products.

    A two-stage aggregate: first per (customer, product), which spreads a hot
    customer's lines over many groups and makes the distinct count a plain
    count, then per customer.
    """
    per_product = clean.groupBy("customer_id", "stock_code").agg(
        F.count("invoice_no").alias("numbered"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(exact(F.col("total_price"))).alias("spend"),
    )
    return per_product.groupBy("customer_id").agg(
        F.sum("numbered").alias("total_transactions"),
        (F.sum("spend").cast("double") / F.sum("lines")).alias("avg_order_value"),
        F.count("stock_code").alias("unique_products"),
    )


def purchase_stats_of_totals(totals: DataFrame, clean: DataFrame) -> DataFrame:
    """The figures of ``purchase_stats`` where ``rfm.customer_totals_with_lines`` are at hand.

    Only the products are left to count, so the lines pass on no money: most of
    them are a customer's only line of a product, which no partial sum shortens.
    """
    products = clean.select("customer_id", "stock_code").distinct().groupBy("customer_id").agg(F.count("stock_code").alias("unique_products"))
    return totals.join(products, "customer_id").select(
        "customer_id",
        F.col("numbered").alias("total_transactions"),
        (F.col("monetary") / F.col("lines")).alias("avg_order_value"),
        "unique_products",
    )


def churn_label(recency_col: str = "recency", churn_days: int = CHURN_DAYS):
    """1 when the customer has been silent more than ``churn_days`` days, else 0."""
    return (F.col(recency_col) > churn_days).cast("int")


def churn_features(rfm: DataFrame, stats: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Scored customers with their purchase statistics and the churn label."""
    return rfm.select(*SCORED_RFM_COLUMNS).join(stats, "customer_id", "left").select(
        *SCORED_RFM_COLUMNS,
        "total_transactions",
        "avg_order_value",
        "unique_products",
        churn_label(churn_days=churn_days).alias("churn"),
    )


def churn_rate(features: DataFrame) -> DataFrame:
    """One row: mean churn label and customer count."""
    return features.agg(F.avg("churn").alias("churn_rate"), F.count(F.lit(1)).alias("customers"))


def churn_threshold_sweep(rfm: DataFrame, thresholds: Sequence[int] = SWEEP_DAYS) -> DataFrame:
    """Churn rate under several silence thresholds, from one aggregate."""
    counts = rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.col("recency") > t).alias(f"t{t}") for t in thresholds],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast("int").alias("threshold_days"),
                F.col("customers").alias("customers"),
                F.col(f"t{t}").alias("churned"),
                F.try_divide(F.col(f"t{t}").cast("double"), F.col("customers")).alias("churn_rate"),
            )
            for t in thresholds
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def split_quotas(class_counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ceil(f n) in total, shared by largest remainders."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    total = math.ceil(Fraction(str(test_fraction)) * n)
    base = {c: (total * m) // n for c, m in class_counts.items()}
    remainder = {c: (total * m) % n for c, m in class_counts.items()}
    left = total - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-remainder[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(
    features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED, label: str = "churn"
) -> DataFrame:
    """Exact stratified split: each customer is ``train`` or ``test``.

    Class sizes (one row per class) fix the quotas. Within each class,
    customers are ordered by a seeded hash of their id and numbered with the
    distributed row numbering, so the split is reproducible and never sorts
    in a single task; the lowest numbers in each class form its test share.
    """
    base = materialize(features.select("customer_id", label))
    counts = {r[label]: r["n"] for r in base.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(counts, test_fraction)
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running
        running += counts[c]
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("customer_id").cast("string")))
    indexed = with_row_index(base.withColumn("_h", order), [label, "_h", "customer_id"], "_i")
    cutoff = F.lit(None).cast("bigint")
    for c in sorted(counts):
        cutoff = F.when(F.col(label) == c, F.lit(offsets[c] + quotas[c])).otherwise(cutoff)
    return indexed.select(
        "customer_id",
        F.col(label).alias(label),
        F.when(F.col("_i") < cutoff, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


@dataclass
class ChurnModel:
    """A fitted churn forest with the tables it produced."""

    model: RandomForestClassificationModel | None  # None when there was no customer to learn from
    feature_cols: list[str]
    split: DataFrame
    test_scored: DataFrame | None  # None until the forest has scored them
    trees: Broadcast | None  # the model's trees, as scoring needs them


def _assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def score(trees: Broadcast | None, features: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Class-1 probability and class for each customer; 0 where the model has seen one class only."""
    if trees is None:
        return features.withColumn("churn_probability", F.lit(0.0)).withColumn("churn_prediction", F.lit(0))
    return features.withColumn("churn_probability", forest.probability(trees, feature_cols)).withColumn(
        "churn_prediction", (F.col("churn_probability") > 0.5).cast("int")
    )


def fit_forest(
    customers: DataFrame,
    label: str,
    feature_cols: Sequence[str] = CHURN_FEATURES,
    trees: int = TREES,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    features_per_split: str = FEATURES_PER_SPLIT,
    max_bins: int = MAX_BINS,
    most_customers: int = MOST_TRAINING_CUSTOMERS,
) -> RandomForestClassificationModel | None:
    """A random forest that tells ``label`` from the features; none without customers.

    Beyond ``most_customers`` a sample by a seeded hash of the customer number
    is learned from, the same share of each class. Trees train across executors.
    Node ids are cached (and checkpointed every ten levels), so deep trees do
    not replay the whole tree for every row at each level. Bootstrap samples
    depend on the partitions and their order, so both follow from the customers
    alone: the same seed gives the same forest on any cluster.
    """
    rows = customers.count()
    if not rows:
        return None
    buckets = 1 << 30
    if rows > most_customers:
        share = F.lit(most_customers * buckets // rows)
        customers = customers.filter(F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(buckets)) < share)
    train = _assembler(feature_cols).transform(customers)
    parts = max(8, -(-min(rows, most_customers) // TRAINING_ROWS))
    classifier = RandomForestClassifier(
        labelCol=label,
        featuresCol="features",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy=features_per_split,
        seed=seed,
        impurity="gini",
        minInstancesPerNode=1,
        bootstrap=True,
        subsamplingRate=1.0,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=NODE_STATS_MB,
    )
    return classifier.fit(train.repartition(parts, "customer_id").sortWithinPartitions("customer_id"))


def train_churn_model(
    features: DataFrame,
    feature_cols: Sequence[str] = CHURN_FEATURES,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    model_dir: str | None = None,
    **forest_settings,
) -> ChurnModel:
    """Fit the forest on the training split and score the test split.

    ``features`` is read several times, so pass a table that is stored or
    materialized. Scoring reads the forest from where it is saved: the new folder
    ``model_dir``, for ``load_model``, or else a scratch folder. For
    ``forest_settings`` see ``fit_forest``.
    """
    split = materialize(stratified_split(features, test_fraction, seed))
    labelled = features.join(split.select("customer_id", "split"), "customer_id")
    model = fit_forest(labelled.filter(F.col("split") == "train"), "churn", feature_cols, seed=seed, **forest_settings)
    fitted = ChurnModel(model=model, feature_cols=list(feature_cols), split=split, test_scored=None, trees=None)
    if model:
        path = model_dir or scratch_path(features.sparkSession, "forest")
        save_model(fitted, path)
        fitted.trees = forest.packed_forest(features.sparkSession, f"{path.rstrip('/')}/forest")
    fitted.test_scored = score(fitted.trees, labelled.filter(F.col("split") == "test"), feature_cols)
    return fitted


def save_model(fitted: ChurnModel, path: str) -> None:
    """Save the forest (and its feature list) to a new folder ``path``."""
    fitted.model.save(f"{path.rstrip('/')}/forest")
    spark = fitted.split.sparkSession
    spark.createDataFrame([(i, c) for i, c in enumerate(fitted.feature_cols)], "position int, feature string").write.parquet(
        f"{path.rstrip('/')}/features"
    )


def load_model(spark, path: str, features: DataFrame) -> ChurnModel:
    """A saved forest with the split of ``features`` (the split is recomputed, it is exact and seeded)."""
    model = RandomForestClassificationModel.load(f"{path.rstrip('/')}/forest")
    cols = [r["feature"] for r in spark.read.parquet(f"{path.rstrip('/')}/features").orderBy("position").collect()]
    split = materialize(stratified_split(features))
    test = features.join(split.filter(F.col("split") == "test").select("customer_id"), "customer_id")
    trees = forest.packed_forest(spark, f"{path.rstrip('/')}/forest")
    return ChurnModel(model=model, feature_cols=cols, split=split, test_scored=score(trees, test, cols), trees=trees)


def training_metrics(fitted: ChurnModel) -> DataFrame:
    """One row: split sizes, test ROC-AUC, accuracy and class-1 precision, recall, F1."""
    scored = materialize(fitted.test_scored.select("customer_id", "churn", "churn_prediction", "churn_probability"))
    sizes = fitted.split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    ).first()
    auc = roc_auc(scored).first()["roc_auc"]
    report = {r["label"]: r for r in classification_report(scored).collect()}
    row = (
        sizes["train_rows"],
        sizes["test_rows"],
        auc,
        report["accuracy"]["f1"],
        report["1"]["precision"],
        report["1"]["recall"],
        report["1"]["f1"],
    )
    spark = scored.sparkSession
    return spark.createDataFrame(
        [row],
        "train_rows bigint, test_rows bigint, roc_auc double, accuracy double, "
        "precision_1 double, recall_1 double, f1_1 double",
    )


def churn_predictions(fitted: ChurnModel, features: DataFrame) -> DataFrame:
    """Class and probability for every customer, training rows included."""
    return score(fitted.trees, features, fitted.feature_cols).select(
        "customer_id", "recency", "frequency", "monetary", "churn", "churn_prediction", "churn_probability"
    )


def feature_importance(fitted: ChurnModel) -> DataFrame:
    """Impurity importance of each feature, largest first."""
    weights = fitted.model.featureImportances.toArray().tolist() if fitted.model else []
    spark = fitted.split.sparkSession
    rows = list(zip(fitted.feature_cols, [float(w) for w in weights]))
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.desc("importance"), F.asc("feature")
    )


def churn_test_report(fitted: ChurnModel) -> DataFrame:
    """Precision, recall, F1 and support per class on the customers that the forest has not learned from."""
    return classification_report(materialize(fitted.test_scored.select("churn", "churn_prediction")))


def churn_calibration(fitted: ChurnModel, groups: int = 10) -> DataFrame:
    """Mean predicted probability beside the churn rate, per tenth of the test customers by probability.

    ``decile`` 10 holds those most likely to churn; ties are dealt by customer number.
    """
    scored = fitted.test_scored.select("customer_id", "churn", "churn_probability")
    ranked = materialize(with_row_index(scored, ["churn_probability", "customer_id"], "_i"))
    n = max(ranked.count(), 1)
    decile = F.expr(f"((_i + 1) * {groups} + {n - 1}) div {n}").cast("int")  # rank times ten over n, rounded up
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_probability").alias("mean_probability"),
        F.count_if(F.col("churn") == 1).alias("churned"),
        F.avg(F.col("churn").cast("double")).alias("churn_rate"),
    )


def top_churn_risk(predictions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` highest churn probabilities (ties by customer), rounded after choosing."""
    return (
        predictions.orderBy(F.desc("churn_probability"), F.asc("customer_id"))
        .limit(top)
        .select("customer_id", "recency", "frequency", "monetary", F.bround("churn_probability", 3).alias("churn_probability"))
    )
