"""Classify paragraphs by license family using logistic regression on binary unigram and bigram features.

The model is trained with Spark ML and stored as a weights table, so inference is a join followed by a sum.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sensorframe.llm.license_texts import UNKNOWN, labelled_paragraphs, templates
from sensorframe.llm.rows import text_or_empty
from sensorframe.sources.scratch import materialize

# N-grams made up entirely of these words carry no information about the license.
_STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()
# Search grid for calibration.
_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]
# Assumed error rate of the validation labels (following Platt, 1999). Prevents overconfidence on an easy sample.
_LABEL_SMOOTHING = 0.01


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small materialized DataFrame. Unlike ``createDataFrame``, this does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    payload = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return materialize(
        spark.range(1, numPartitions=1).select(
            F.inline(F.from_json(F.lit(payload), ArrayType(struct_type)))
        )
    )


def with_ngrams(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``grams`` column with the text's distinct lowercase unigrams and bigrams."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    words = F.col("words")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat_ws(" ", left, right),
    )
    tokenized_df = df.withColumn(
        "words", F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]++"), 0)
    )
    return tokenized_df.withColumn("grams", F.array_union(words, bigrams)).drop("words")


def _with_informative_ngrams(df: DataFrame, text_column: str) -> DataFrame:
    def is_informative(ngram: Column) -> Column:
        return F.exists(F.split(ngram, " "), lambda word: ~word.isin(_STOP_WORDS))

    return with_ngrams(df, text_or_empty(text_column)).withColumn(
        "grams", F.filter("grams", is_informative)
    )


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier. `classes` starts with ``unknown``; `templates` holds (family, text, n-gram count).

    `features` has one row per known ``gram``, with its per-class ``weights`` and the ``templates`` that contain it.
    Training caps its size at `max_features` plus the template n-grams, so it is always broadcast.
    """

    classes: list[str]
    intercepts: list[float]
    features: DataFrame
    templates: list[tuple[str, str, int]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def evidence(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``logits`` and the ``templates`` matched per n-gram for each distinct key with any known ``grams``."""
        features = F.broadcast(self.features)
        matched = df.select(*keys, F.explode_outer("grams").alias("gram")).join(
            features, "gram", "left_semi"
        )
        deduped = matched.groupBy(keys).agg(F.collect_set("gram").alias("grams"))
        weighted = deduped.select(
            *keys, F.explode_outer(F.sort_array("grams")).alias("gram")
        ).join(features, "gram")
        logits = [
            F.sum(F.col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        template_ids = F.flatten(F.collect_list("templates"))
        return weighted.groupBy(keys).agg(
            F.array(logits).alias("logits"), template_ids.alias("templates")
        )

    def probabilities(
        self, temperature: Column | None = None, unknown_shift: Column | None = None
    ) -> Column:
        """Return the calibrated softmax of ``logits``."""
        scale = self.temperature if temperature is None else temperature
        shift = self.unknown_shift if unknown_shift is None else unknown_shift
        logits = F.col("logits")
        exp_logits = F.transform(
            logits,
            lambda logit, i: F.exp(
                (logit - F.array_max(logits)) / scale + (i == 0).cast("int") * shift
            ),
        )
        return F.aggregate(
            exp_logits,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(exp_logits, lambda x: x / total),
        )

    def calibrated(self, validation_df: DataFrame) -> Self:
        """Return the model with the temperature and unknown-class shift that minimize validation loss."""
        scored = (
            self.evidence(validation_df, ["paragraph", "label"])
            .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
            .withColumn("unknown_shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
        )
        label_prob = F.col("right")
        loss = -(1 - _LABEL_SMOOTHING) * F.log(
            label_prob + 1e-12
        ) - _LABEL_SMOOTHING * F.log(1 - label_prob + 1e-12)
        losses = (
            scored.withColumn(
                "right",
                self.probabilities(F.col("temperature"), F.col("unknown_shift"))[
                    F.col("label")
                ],
            )
            .groupBy("temperature", "unknown_shift")
            .agg(F.round(F.avg(loss), 9).alias("loss"))
        )
        best_params = (
            losses.orderBy("loss", "temperature", "unknown_shift").drop("loss").first()
        )
        return replace(self, **best_params.asDict()) if best_params else self


def train_license_model(
    examples: DataFrame,
    reference_templates: Sequence[tuple[str, str]],
    max_examples: int = 50_000,
    max_features: int = 20_000,
    folds: int = 5,
) -> LicenseModel:
    """Train on up to `max_examples` distinct (``family``, ``paragraph``) rows, calibrating on one of `folds` folds.

    The examples must include paragraphs that grant no listed license, labeled ``unknown``. Rows with nulls are dropped.
    `reference_templates` holds the (family, text) pairs used to confirm predictions.
    """
    spark = examples.sparkSession
    paragraph_hash = F.xxhash64("paragraph")
    sample = (
        examples.select("family", "paragraph")
        .dropna()
        .distinct()
        .orderBy(paragraph_hash, "family")
        .limit(max_examples)
    )
    sample = materialize(_with_informative_ngrams(sample, "paragraph"))
    is_validation = F.pmod(paragraph_hash, F.lit(folds)) == 0
    families = set(
        sample.filter(~is_validation).agg(F.collect_set("family")).first()[0]
    )
    if not (families > {UNKNOWN} and reference_templates):
        raise ValueError(
            f"Training needs templates, and examples both of some family and of {UNKNOWN}"
        )
    classes = [UNKNOWN, *sorted(families - {UNKNOWN})]
    label = (F.array_position(F.lit(classes), F.col("family")) - 1).cast("int")
    sample = sample.withColumn("label", label).filter(label >= 0)

    train_df = sample.filter(~is_validation)
    vectorizer = CountVectorizer(
        inputCol="grams",
        outputCol="features",
        binary=True,
        minDF=3,
        vocabSize=max_features,
    )
    vectorizer_model = vectorizer.fit(train_df)
    lr = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = lr.fit(vectorizer_model.transform(train_df))
    weights = dict(
        zip(
            vectorizer_model.vocabulary,
            lr_model.coefficientMatrix.toArray().T.round(4).tolist(),
        )
    )

    template_rows = _with_informative_ngrams(
        literal_table(spark, reference_templates, "family string, text string"), "text"
    ).collect()
    template_ids_by_ngram = {ngram: [] for ngram in weights}
    for template_id, template in enumerate(template_rows):
        for ngram in template.grams:
            template_ids_by_ngram.setdefault(ngram, []).append(template_id)
    features = [
        (ngram, weights.get(ngram, [0.0] * len(classes)), ids)
        for ngram, ids in template_ids_by_ngram.items()
    ]
    model = LicenseModel(
        classes,
        lr_model.interceptVector.toArray().tolist(),
        literal_table(
            spark, features, "gram string, weights array<double>, templates array<int>"
        ),
        [
            (template.family, template.text, len(template.grams))
            for template in template_rows
        ],
    )
    return model.calibrated(sample.filter(is_validation))


def standard_license_model(spark: SparkSession) -> LicenseModel:
    """Train a model on the built-in license families in `license_texts`."""
    examples = literal_table(
        spark, labelled_paragraphs(), "family string, paragraph string"
    )
    return train_license_model(examples, templates())
