"""License detection: classify each paragraph in a corpus and confirm the prediction against its family's templates.

The corpus is processed with built-in functions only, and no text is shuffled. Paragraphs with no known n-grams cannot
grant a license, and are dropped map-side by the join with the weights table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.license_model import (
    LicenseModel,
    standard_license_model,
    with_ngrams,
)
from sensorframe.llm.license_texts import (
    FAMILIES,
    RIGHTS_RESERVED_NOTICE,
    TERMS,
    UNKNOWN,
)
from sensorframe.llm.rows import document_key, text_or_empty
from sensorframe.llm.tables import read_documents

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75
# Minimum number of n-grams an excerpt needs to fully match a longer template.
FRAGMENT_NGRAMS = 15
# A newline ends a paragraph unless it is a line wrap, i.e. it follows a letter or comma and precedes more text.
PARAGRAPH_BREAK = r"\n(?:(?<![\p{L},]\r?\n)|(?=[ \t\r]*+\n))"


def _best_template(model: LicenseModel) -> Column:
    """Return the ``similarity`` and ``text`` of the predicted family's template with the highest n-gram overlap."""
    families, texts, ngram_counts = (
        F.lit(list(values)) for values in zip(*model.templates)
    )
    candidates = F.filter(
        F.array_distinct("templates"), lambda idx: families[idx] == F.col("family")
    )

    def score_template(idx: Column) -> Column:
        overlap = F.size(F.filter("templates", lambda matched_idx: matched_idx == idx))
        max_overlap = F.least(
            ngram_counts[idx], F.greatest("n_grams", F.lit(FRAGMENT_NGRAMS))
        )
        return F.struct(
            (overlap / max_overlap).alias("similarity"),
            overlap.alias("shared"),
            texts[idx].alias("text"),
        )

    return F.array_max(F.transform(candidates, score_template))


def license_paragraphs(
    documents: DataFrame,
    model: LicenseModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return the paragraphs classified into a license family, indexed from 0 within each document.

    Each row has the ``family``, its calibrated ``probability``, its closest ``template``, and ``similarity``, the
    fraction of the template's n-grams matched. A prediction is ``confirmed`` if both scores meet their thresholds.

    Texts and paragraphs are never truncated, and null or empty ones produce no rows. Ties between classes resolve to
    ``unknown`` first, then alphabetically. Rows are deduplicated by id and text, and null ids are preserved. Empty
    input produces empty output. Other columns are ignored regardless of their names.
    """
    paragraphs = documents.select(
        document_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    ).select(
        "key", F.posexplode(F.split("text", paragraph_break)).alias("paragraph", "text")
    )
    ngrams_df = with_ngrams(paragraphs, F.col("text")).withColumn(
        "n_grams", F.size("grams")
    )
    probability = F.array_max("probabilities")
    best_match = F.col("best")
    similarity = F.coalesce(best_match["similarity"], F.lit(0.0))
    return (
        model.evidence(ngrams_df, ["key", "paragraph", "n_grams"])
        .withColumn("probabilities", model.probabilities())
        .withColumn(
            "family",
            F.lit(model.classes)[F.array_position("probabilities", probability) - 1],
        )
        .filter(F.col("family") != UNKNOWN)
        .withColumn("best", _best_template(model))
        .select(
            F.col("key.id").alias(id_column),
            "paragraph",
            "family",
            F.round(probability, 4).alias("probability"),
            best_match["text"].alias("template"),
            similarity.alias("similarity"),
            ((probability >= MIN_PROBABILITY) & (similarity >= MIN_SIMILARITY)).alias(
                "confirmed"
            ),
        )
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Aggregate `license_paragraphs` to one row per distinct id, including null.

    ``families`` lists all confirmed families. ``license`` is the first with the strictest ``terms``, reported with its
    ``probability``. Families with unlisted terms rank as strictest, and any other notice takes precedence over a bare
    `RIGHTS_RESERVED_NOTICE`. If nothing is confirmed, ``license`` and ``terms`` are both ``unknown``.
    ``n_unconfirmed`` counts paragraphs that look like a notice but match no template and need manual review.
    """
    predictions = license_paragraphs(documents, model, id_column, text_column)
    ranks = F.map_from_arrays(
        F.lit(list(FAMILIES)),
        F.lit([TERMS.index(family.terms) for family in FAMILIES.values()]),
    )
    rank = F.coalesce(ranks[F.col("family")], F.lit(len(TERMS))).alias("rank")
    is_decisive = (F.col("template") != RIGHTS_RESERVED_NOTICE).alias("is_decisive")
    precedence = F.struct(
        is_decisive, rank, -F.col("paragraph"), "probability", "family"
    )
    confirmed = F.col("confirmed")
    strictest = F.col("strictest")
    aggregated = (
        documents.select(id_column)
        .unionByName(predictions, allowMissingColumns=True)
        .groupBy(id_column)
        .agg(
            F.max(F.when(confirmed, precedence)).alias("strictest"),
            F.sort_array(F.collect_set(F.when(confirmed, F.col("family")))).alias(
                "families"
            ),
            F.count_if(~confirmed).alias("n_unconfirmed"),
        )
    )
    return aggregated.select(
        id_column,
        F.coalesce(strictest["family"], F.lit(UNKNOWN)).alias("license"),
        F.coalesce(F.get(F.lit(TERMS), strictest["rank"]), F.lit(UNKNOWN)).alias(
            "terms"
        ),
        strictest["probability"].alias("probability"),
        "families",
        "n_unconfirmed",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared license and its usage terms."""
    return scan_licenses(read_documents(spark, data_dir), standard_license_model(spark))
