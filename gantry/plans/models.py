"""Learned models over schedules: which sites will slip, how long tasks really take, and
what work topics task names fall into. All three use Spark ML pipelines, so feature
building, training and scoring run distributed over the tables.

Splits into training and held-out rows are a seeded hash of the row's key, so they
are reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.dates import days_between, text_to_date
from gantry.operators.materialize import store_rows
from gantry.plans.estimates import name_tokens

SPLIT_SEED = 7


def held_out(key, seed: int = SPLIT_SEED, test_share: float = 0.2):
    """True for about ``test_share`` of keys, chosen by a seeded hash."""
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 30) - 1))
    return (bits.cast("double") / F.lit(float(1 << 30))) < F.lit(test_share)


def _filled(c, name: str) -> list:
    """A numeric feature with NULL/NaN replaced by 0, plus a 0/1 flag that it was missing."""
    missing = c.isNull() | F.isnan(c.cast("double"))
    return [
        F.when(missing, F.lit(0.0)).otherwise(c.cast("double")).alias(name),
        missing.cast("double").alias(f"{name}_missing"),
    ]


def slip_features(matrix: DataFrame, counts: DataFrame) -> DataFrame:
    """Per site name, features from baseline and last-month cells only, and project/task counts."""
    contract = F.col("original_end_baseline")
    feats = matrix.join(counts, "site_name", "left").select(
        "site_name",
        *_filled(days_between(F.col("forecast_end_previous"), contract), "prev_vs_contract"),
        *_filled(days_between(F.col("forecast_end_baseline"), contract), "baseline_vs_contract"),
        *_filled(days_between(F.col("forecast_end_previous"), F.col("forecast_end_baseline")), "prev_vs_baseline"),
        *_filled(days_between(F.col("forecast_end_previous"), F.col("contract_start_baseline")), "prev_duration"),
        *_filled(F.col("projects"), "projects"),
        *_filled(F.col("tasks"), "tasks"),
    )
    return feats


def slip_risk_model(features: DataFrame, report: DataFrame) -> DataFrame:
    """A forest of shallow trees for 'forecast beyond contract end this month' on the
    features (shallow trees capture the missing-snapshot patterns a linear model misses, and a
    forest's average holds up when few sites are labelled);
    returns every labelled site with its risk and whether it was held out."""
    labels = report.filter(F.col("slip_vs_contract_days").isNotNull()).select(
        "site_name", (F.col("slip_vs_contract_days") > 0).cast("double").alias("label")
    )
    rows = features.join(labels, "site_name", "inner").withColumn("in_test", held_out(F.col("site_name")))
    inputs = [c for c in features.columns if c != "site_name"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            RandomForestClassifier(featuresCol="features", labelCol="label", maxDepth=3, numTrees=100, seed=1),
        ]
    )
    train = rows.filter(~F.col("in_test"))
    if train.filter(F.col("label") == 1).isEmpty() or train.filter(F.col("label") == 0).isEmpty():
        rate = train.agg(F.avg("label")).first()[0]
        return rows.select("site_name", F.lit(float(rate or 0.0)).alias("risk"), "in_test")
    model = pipeline.fit(train)
    scored = model.transform(rows)
    return scored.select("site_name", vector_to_array("probability")[1].alias("risk"), "in_test")


def duration_rows(current: DataFrame, calendar_hours: DataFrame) -> DataFrame:
    """Finished tasks with a valid actual start: actual and planned days and plan features."""
    act_start = text_to_date(F.col("act_begin_date"))
    rows = current.join(calendar_hours, "clndr_code", "left").select(
        "task_code_1",
        F.coalesce(F.col("task_type"), F.lit("")).alias("task_type"),
        days_between(F.col("act_end_date"), act_start).alias("actual_days"),
        days_between(F.col("target_end_date"), F.col("target_begin_date")).alias("planned_days"),
        F.col("day_hr_count"),
        F.col("total_float_hr_count"),
    )
    return rows.filter(F.col("actual_days").isNotNull())


def task_duration_model(rows: DataFrame) -> DataFrame:
    """Gradient-boosted trees predicting actual days from the plan; held-out tasks only."""
    data = rows.select(
        "task_code_1",
        "task_type",
        "actual_days",
        *_filled(F.col("planned_days"), "planned"),
        *_filled(F.col("day_hr_count"), "day_hours"),
        *_filled(F.col("total_float_hr_count"), "float_hours"),
    ).withColumn("in_test", held_out(F.col("task_code_1")))
    numeric = ["planned", "planned_missing", "day_hours", "day_hours_missing", "float_hours", "float_hours_missing"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="task_type", outputCol="_type_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_type_ix"], outputCols=["_type_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, "_type_vec"], outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="_label", maxIter=40, maxDepth=5, lossType="absolute", seed=1),
        ]
    )
    data = data.withColumn("_label", F.col("actual_days").cast("double"))
    model = pipeline.fit(data.filter(~F.col("in_test")))
    test = model.transform(data.filter(F.col("in_test")))
    return test.select("task_code_1", F.col("actual_days").cast("int").alias("actual_days"), F.col("prediction").alias("predicted_days"))


def task_name_topics(current: DataFrame, topics: int = 8, features: int = 1 << 14, seed: int = 3) -> DataFrame:
    """Latent topics of task names (LDA over word counts of whole names): per task its most
    likely topic, that topic's weight and the topic's most frequent words.

    Words are hashed into ``features`` columns, so every word counts, however rare. The model learns
    from every task in many passes, so their word counts are stored first. A name's topics depend on
    its words alone, so each distinct name is scored once."""
    hashing = HashingTF(inputCol="words", outputCol="counts", numFeatures=features)

    def counted(names: DataFrame) -> DataFrame:
        return hashing.transform(names.withColumn("words", name_tokens(F.col("task_name"))).filter(F.size("words") > 0))

    tasks = store_rows(counted(current.select("project_code", "task_code_1", "task_name")).drop("words"))
    model = LDA(k=topics, maxIter=20, seed=seed, featuresCol="counts", optimizer="online").fit(tasks.select("counts"))
    names = counted(tasks.groupBy("task_name").agg(F.count(F.lit(1)).alias("tasks")))
    scored = model.transform(names).withColumn("_mix", vector_to_array(F.col("topicDistribution")))
    best = F.array_position(F.col("_mix"), F.array_max(F.col("_mix"))) - 1
    named = store_rows(scored.select("task_name", "tasks", "words", best.cast("int").alias("topic"), F.array_max("_mix").alias("topic_weight")))
    uses = named.select("topic", "tasks", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.sum("tasks").alias("count"))
    ranked = uses.withColumn("_n", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("count"), "word"))).filter("_n <= 5")
    leading = ranked.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("_n", "word"))), lambda x: x["word"]).alias("top_words"))
    named = named.drop("tasks", "words").join(F.broadcast(leading), "topic", "left")  # one row for each topic
    return tasks.drop("counts").join(named, "task_name").select("topic", "project_code", "task_code_1", "task_name", "topic_weight", "top_words")
