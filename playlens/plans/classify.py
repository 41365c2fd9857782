"""TF-IDF naive Bayes text classifiers, with the fitted model as two tables.

Documents arrive as ``(key, label, tokens)``.  Each is assigned to training or test by
:func:`playlens.plans.catalog.hash_split` of its key, which depends on nothing but the key.
A document's weights are ``w = tf * ln((N + 1) / (df + 1))``, with ``N`` training documents of which ``df``
hold the term, and a class scores

    ``ln((n_c + 1) / (N + K)) + sum_t w_t * ln((w_ct + 1) / (w_c + V))``

with ``K`` classes, ``V`` terms, ``n_c`` documents of the class, ``w_ct`` its summed weight of a term and ``w_c`` of all terms.
A tie goes to the first label in ascending order.

The model is a table with one row per class and one with a row per term, which holds the term's contribution to each
class.  Documents are scored by joining their terms with it, so a vocabulary of any size works and none of it
passes through the driver, where only the few classes are known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.text import explode_tokens
from playlens.operators.lookup import salted_join
from playlens.plans.catalog import hash_split
from playlens.session import scratch_path


@dataclass
class BayesModel:
    """``classes (label, prior)`` and ``terms (term, weights)``, a weight per class in ascending order of labels."""

    classes: DataFrame
    terms: DataFrame

    def save(self, folder: str) -> None:
        self.classes.write.parquet(f"{folder}/classes")
        self.terms.write.parquet(f"{folder}/terms")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BayesModel:
        return cls(spark.read.parquet(f"{folder}/classes"), spark.read.parquet(f"{folder}/terms"))


def with_split(docs: DataFrame, key: str, seed: int = 11, train_share: int = 60) -> DataFrame:
    """Adds ``split`` (``train`` or ``test``) from a seeded hash of the decimal key."""
    return docs.withColumn("split", hash_split(F.col(key).cast("string"), seed, train_share))


def fit_classifier(train: DataFrame, label: str = "label", tokens: str = "tokens", folder: str | None = None) -> BayesModel:
    """Fit on training documents; the model is written under ``folder`` (a scratch folder if none is given) and read back."""
    spark = train.sparkSession
    folder = folder or scratch_path(spark, "bayes")
    docs = train.select(F.monotonically_increasing_id().alias("doc"), F.col(label).alias("label"), F.col(tokens).alias("tokens"))
    sizes = [(r.label, r["count"]) for r in docs.groupBy("label").count().orderBy("label").collect()]  # a row per class
    n, k = sum(size for _, size in sizes), len(sizes)

    in_docs = explode_tokens(docs, "tokens", ["doc", "label"], out="term").groupBy("doc", "label", "term").agg(F.count(F.lit(1)).alias("n"))
    per_class = in_docs.groupBy("term", "label").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("df"))
    by_label = F.map_from_entries(F.collect_list(F.struct("label", "n")))  # at most an entry per class
    per_term = per_class.groupBy("term").agg(by_label.alias("n"), F.sum("df").alias("df"))
    counts = F.array(*(F.coalesce(F.col("n")[label], F.lit(0)).cast("double") for label, _ in sizes)) if sizes else F.array().cast("array<double>")
    idf = F.log((F.lit(n) + 1.0) / (F.col("df") + 1.0))
    per_term.select("term", idf.alias("idf"), counts.alias("n")).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")

    totals = counted.agg(F.count(F.lit(1)), *(F.sum(F.col("n")[i] * F.col("idf")) for i in range(k))).first()
    below = [(total or 0.0) + totals[0] for total in totals[1:]]
    weight = lambda i: F.col("idf") * F.log((F.col("n")[i] * F.col("idf") + 1.0) / F.lit(below[i]))
    terms = counted.select("term", F.array(*map(weight, range(k))).cast("array<double>").alias("weights"))
    classes = spark.createDataFrame(sizes, "label string, n bigint")
    BayesModel(classes.select("label", F.log((F.col("n") + 1.0) / F.lit(float(n + k))).alias("prior")), terms).save(folder)
    return BayesModel.load(spark, folder)


def predict(model: BayesModel, docs: DataFrame, keep: list[str], tokens: str = "tokens") -> DataFrame:
    """``keep`` columns plus ``predicted`` and its ``probability`` (softmax share of the top score); both null
    for a model without classes.  Repeated rows each have a row."""
    classes = model.classes.orderBy("label").collect()
    if not classes:
        return docs.select(*keep, F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("probability"))
    rows = docs.select(F.monotonically_increasing_id().alias("__row"), *keep, F.col(tokens).alias("__tokens"))
    terms = rows.select("__row", *keep, F.explode_outer("__tokens").alias("term")).groupBy("__row", *keep, "term").count()
    found = salted_join(terms, model.terms, "term", ["__row"], "left")
    scores = [
        (F.lit(c.prior) + F.coalesce(F.sum(F.col("count") * F.col("weights")[i]), F.lit(0.0))).alias(f"__{i}") for i, c in enumerate(classes)
    ]
    scored = found.groupBy("__row", *keep).agg(*scores).withColumn("__scores", F.array(*(f"__{i}" for i in range(len(classes)))))
    top = F.array_max("__scores")
    label = F.array(*(F.lit(c.label) for c in classes))[F.array_position("__scores", top).cast("int") - 1]
    share = 1.0 / F.aggregate("__scores", F.lit(0.0), lambda total, s: total + F.exp(s - top))
    return scored.select(*keep, label.alias("predicted"), share.alias("probability"))


def train_and_predict(docs: DataFrame, key: str, label: str = "label", tokens: str = "tokens",
                      seed: int = 11, train_share: int = 60) -> tuple[BayesModel, DataFrame]:
    """Split, fit on training rows, and predict the test rows (``key, label, predicted, probability``)."""
    split = with_split(docs, key, seed, train_share)
    model = fit_classifier(split.where(F.col("split") == "train"), label, tokens)
    test = split.where(F.col("split") == "test")
    return model, predict(model, test, [key, label], tokens)


def evaluation(predictions: DataFrame, label: str = "label") -> DataFrame:
    """Per label (true or predicted): counts, precision and recall; a row with a null label
    holds the totals, where precision and recall are both the accuracy."""
    correct = (F.col(label) == F.col("predicted")).cast("long")
    votes = predictions.select(
        F.explode(
            F.array(
                F.struct(F.col(label).alias("label"), F.lit(1).alias("t"), F.lit(0).alias("p"), correct.alias("c")),
                F.struct(F.col("predicted").alias("label"), F.lit(0).alias("t"), F.lit(1).alias("p"), F.lit(0).alias("c")),
            )
        ).alias("v")
    ).select("v.*")
    per_label = votes.groupBy("label").agg(
        F.sum("t").alias("n_true"), F.sum("p").alias("n_predicted"), F.sum("c").alias("n_correct")
    )
    overall = predictions.agg(
        F.count(F.lit(1)).alias("n_true"), F.count(F.lit(1)).alias("n_predicted"), F.sum(correct).alias("n_correct")
    ).select(F.lit(None).cast("string").alias("label"), "*")
    rows = per_label.unionByName(overall)
    return rows.select(
        "label",
        F.col("n_true").cast("bigint"),
        F.col("n_predicted").cast("bigint"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), "n_predicted").alias("precision"),
        F.try_divide(F.col("n_correct").cast("double"), "n_true").alias("recall"),
    )
