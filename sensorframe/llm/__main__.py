"""Run a corpus query on a directory of tables: ``python -m sensorframe.llm QUERY --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from sensorframe.llm.chat import conversation_transcripts
from sensorframe.llm.decontamination import contaminated_documents
from sensorframe.llm.language import document_languages
from sensorframe.llm.licenses import document_licenses
from sensorframe.llm.pieces import document_pieces
from sensorframe.llm.quality import document_quality
from sensorframe.llm.simhash import document_near_duplicates
from sensorframe.llm.token_counts import document_token_counts
from sensorframe.llm.token_store import stored_token_ids
from sensorframe.llm.urls import page_url_verdicts
from sensorframe.session import build_session

QUERIES = [
    document_quality,
    document_languages,
    document_near_duplicates,
    contaminated_documents,
    document_licenses,
    page_url_verdicts,
    conversation_transcripts,
    document_token_counts,
    document_pieces,
    stored_token_ids,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m sensorframe.llm", description="Queries on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        if query is stored_token_ids:
            subparser.add_argument(
                "--store", required=True, help="new folder for the token store"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
