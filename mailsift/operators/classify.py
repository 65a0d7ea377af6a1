"""Package kind predicted from the subject line, for emails whose body held
no package header (forwarded notices, replies quoting a package).

A Spark ML model (word and word-pair counts, hashed, then multinomial naive
Bayes) is trained on the view, where the kind is known from the parsed title.
Only the title part of the subject is used: reply and forward prefixes and
the trailing `` - <site>`` are dropped, because site names are shared by all
kinds and outweigh the few title words. Case is kept: upper-case and
mixed-case titles are different package types. Training is one pass of
distributed counting; scoring is a map-only transformation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions.text import clean_subject
from mailsift.operators.view import package_view

FEATURE_BUCKETS = 1 << 14

# Leading "Re:", "Fw:" and "Fwd:" markers, repeated.
REPLY_PREFIX = r"^(?i:(?:re|fwd?)\s*:\s*)+"
# The site part of a subject: everything from the first " - " on.
SITE_SUFFIX = r"\s+-\s+.*$"


def _stages() -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=False)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=FEATURE_BUCKETS)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=FEATURE_BUCKETS)
    features = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features")
    label = StringIndexer(inputCol="package_kind", outputCol="label", handleInvalid="keep")
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial")
    return Pipeline(stages=[words, pairs, tf_words, tf_pairs, features, label, model])


def subject_title(subject: Column) -> Column:
    """Title part of a display subject: no reply prefixes, no site suffix."""
    bare = F.regexp_replace(F.coalesce(subject, F.lit("")), REPLY_PREFIX, "")
    return F.trim(F.regexp_replace(bare, SITE_SUFFIX, ""))


def training_rows(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """View rows as (message_id, text, package_kind)."""
    view = package_view(pkg, stg)
    return view.select("message_id", subject_title(F.col("clean_subject")).alias("text"), "package_kind")


def train(rows: DataFrame) -> PipelineModel:
    return _stages().fit(rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(message_id, predicted_kind, score) for rows with a ``text`` column."""
    labels = model.stages[-2].labels
    scored = model.transform(rows)
    to_kind = IndexToString(inputCol="prediction", outputCol="predicted_kind", labels=labels)
    named = to_kind.transform(scored)
    return named.select(
        "message_id",
        F.coalesce(F.col("predicted_kind"), F.lit("other")).alias("predicted_kind"),
        F.array_max(vector_to_array("probability")).alias("score"),
    )


def kind_from_subject(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Predicted kind of every email whose stored parse found no header."""
    model = train(training_rows(pkg, stg))
    missing = pkg.filter(F.col("parse_error") == rules.ERR_NO_HEADER).select("message_id")
    scored = stg.join(missing, "message_id", "left_semi").select(
        "message_id", subject_title(clean_subject(F.col("subject"))).alias("text")
    )
    return predict(model, scored)


def holdout_accuracy(pkg: DataFrame, stg: DataFrame, seed: int = 42) -> float:
    """Share of a seeded 20% of view rows whose kind the model trained on the
    other 80% predicts exactly."""
    rows = training_rows(pkg, stg)
    train_rows, test_rows = rows.randomSplit([0.8, 0.2], seed=seed)
    model = train(train_rows)
    predicted = predict(model, test_rows).join(test_rows.select("message_id", "package_kind"), "message_id")
    stats = predicted.agg(F.avg((F.col("predicted_kind") == F.col("package_kind")).cast("double")).alias("acc")).first()
    return float(stats["acc"] or 0.0)
