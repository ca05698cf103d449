"""Language identification with a byte-level CNN, trained on a bounded sample and applied to full texts."""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.llm.byte_network import WINDOW_BYTES, ByteNetwork, train_network
from sensorframe.llm.rows import text_or_empty, with_struct_fields
from sensorframe.llm.tables import read_documents
from sensorframe.llm.workers import map_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
EXCERPT_BYTES = 4 * WINDOW_BYTES


class LanguageModel(NamedTuple):
    """A network and its language labels in class order. `network` is None if there was no labelled training text."""

    languages: list[str]
    network: ByteNetwork | None

    def to_json(self) -> str:
        """Serialize the model to JSON, so it can be trained once and reused on other corpora."""
        weights = [weight.tolist() for weight in self.network or ()]
        return json.dumps({"languages": self.languages, "weights": weights})

    @classmethod
    def from_json(cls, text: str) -> "LanguageModel":
        payload = json.loads(text)
        weights = [np.array(weight, np.float32) for weight in payload["weights"]]
        return cls(payload["languages"], ByteNetwork(*weights) if weights else None)


def _has_letter(text_column: str) -> Column:
    return text_or_empty(text_column).rlike(r"\p{L}")


def _sample_training_excerpts(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Take a stratified sample of at most `sample_size` excerpts by text hash, with an equal quota per language."""
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > min(MAX_LANGUAGES, sample_size):
        raise ValueError(
            f"More than {min(MAX_LANGUAGES, sample_size)} languages are labelled"
        )
    quota = sample_size // max(len(counts), 1)
    sample_fractions = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit([2 * quota / count for count in counts.values()]).cast("array<double>"),
    )
    text_bytes = F.col("text").cast("binary")
    text_hash = F.xxhash64("text")
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length(text_bytes) - EXCERPT_BYTES + 1, F.lit(1))
    ).cast("int")
    excerpts = labelled.filter(_has_letter("text")).select(
        "lang",
        (text_hash / 2.0**64 + 0.5).alias("draw"),
        F.substring(text_bytes, start, EXCERPT_BYTES).alias("excerpt"),
    )
    # Texts above the sampling threshold collapse into one row, so a language with only duplicate texts isn't dropped.
    sample_key = F.least("draw", sample_fractions[F.col("lang")]).alias("slot")
    sampled = excerpts.groupBy("lang", sample_key).agg(
        F.min(F.struct("draw", "excerpt"))["excerpt"].alias("excerpt")
    )
    ranked = sampled.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("slot"))
    )
    return ranked.filter(F.col("rank") <= quota).select("lang", "excerpt")


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_size: int = 8000,
    steps_per_language: int = 150,
) -> LanguageModel:
    """Fit a model on at most `sample_size` labelled documents, collecting up to `EXCERPT_BYTES` of each to the driver.

    Rows with no label or no letters are excluded, and texts are deduplicated. Training is deterministic given the texts
    and labels, regardless of ids, row order or partitioning.
    """
    label = F.col(label_column).cast("string")
    labelled = documents.filter(label.isNotNull()).select(
        label.alias("lang"), text_or_empty(text_column).alias("text")
    )
    sample = sorted(_sample_training_excerpts(labelled, sample_size).collect())
    if not sample:
        return LanguageModel([], None)
    languages, classes = np.unique([row.lang for row in sample], return_inverse=True)
    network = train_network(
        [bytes(row.excerpt) for row in sample],
        classes,
        steps_per_language * len(languages),
    )
    return LanguageModel(languages.tolist(), network)


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.network is None:
        return undetermined

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.network.text_probabilities(
            texts.cast(pa.binary()).to_pylist()
        )[:, :-1]
        fields = [
            pa.array(model.languages).take(probabilities.argmax(axis=1)),
            probabilities.max(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    prediction = map_texts(text_column, predict, "lang_pred string, score double")
    return F.when(_has_letter(text_column), prediction).otherwise(undetermined)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over all windows of the untruncated text.

    Gibberish and unseen scripts are assigned one of the trained languages, but with a score near 0.
    Text that is null, empty or has no letters gets ``und`` with a score of 0, as does all text if the model is
    untrained. Ties are broken alphabetically. Rows are scored independently, so duplicates and null ids are kept, and
    empty input produces empty output. Other columns pass through, unless their names collide with an added column.
    """
    return with_struct_fields(documents, _predict_language(model, text_column))


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score at least `min_score` in one of `languages` (default: all trained languages).

    The default threshold requires half of a text to be in one language. This rejects gibberish, unknown scripts and
    text with no dominant language, but tolerates quotations. An untrained model only rejects text with no letters.
    Columns are unchanged.
    """
    if model.network is None:
        return documents.filter(_has_letter(text_column))
    prediction = _predict_language(model, text_column)
    is_target_language = prediction["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    return documents.filter(is_target_language & (prediction["score"] >= min_score))


def document_languages(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Predict each document's language. Documents marked ``held_out`` are excluded from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    model = train_language_model(documents.filter(~is_held_out))
    return identify_language(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
