"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Shuffle-free stages run first to reduce the input to the joins. Each stage's output is materialized as Parquet in the
shared scratch directory and read back by the next stage, so losing an executor only reruns its active tasks. Each
intermediate result is deleted as soon as the next one is complete.

Every stage processes texts of any length without truncation, returns empty output for empty input, and passes extra
columns through regardless of their names or nulls. Only the last stage overwrites columns, when their names collide
with its output columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sensorframe.llm.decontamination import drop_contaminated
from sensorframe.llm.language import keep_languages, train_language_model
from sensorframe.llm.pieces import DEFAULT_MODEL, encode_pieces
from sensorframe.llm.quality import drop_low_quality
from sensorframe.llm.simhash import drop_near_duplicates
from sensorframe.llm.tables import read_corpus_table, read_documents
from sensorframe.llm.vocabularies import tokenizer_path
from sensorframe.session import build_session
from sensorframe.sources.scratch import ChainMaterializer, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't in any of the corpus's labelled languages, including null and empty texts.

    Documents with a null ``lang`` are classified but excluded from training. If no document is labelled, only texts
    without letters are dropped.
    """
    return keep_languages(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact and near duplicates.

    Identical rows count as duplicates, and all null and empty texts are duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids. Null and empty texts produce no ids; no rows are dropped."""
    return encode_pieces(docs, tokenizer_path(DEFAULT_MODEL)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` and ``benchmark`` tables in `sf_dir` and return the encoded documents."""
    docs = read_documents(spark, sf_dir)
    materializer = ChainMaterializer(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materializer.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and benchmark tables"
    )
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
