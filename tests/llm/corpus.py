"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from sensorframe.llm.tables import CORPUS_TABLES
from tests.tables import create_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "es": "ción os as ñ do que ll rr mente ado ez ra".split(),
    "de": "sch ung ein ver ß keit ü ach pf ge lich zu".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "  two leading spaces and two trailing  ",
    "tabs\tand\r\nline\x0bends\x0c\n\n\n here",
    "no\u00a0break\u00a0 and\u2003  wide\u3000 spaces\u0085 \x1c \x1f end",
    "a word\u2581mark\u2581 inside \u2581\u2581",
    "<|endoftext|> and  <|endoftext|>x <s> </s> <unk> <0x41>",
    "it's we'll don't 'quoted' 3.14 1,000,000 ½ ①",
    "ÀÉÎ Straße İstanbul ǅ ﬁ e\u0301 naïve é è ß à",
    "日本語のテキスト、空白なし。 😀👩‍👩‍👧 \U0010ffff",
    "nul\x00 byte \x00 \x00",
    "fourteen_bytes fifteen_bytes__ sixteen_bytes___ fourteen_bytes",
    " " * 100 + "x" + "=" * 300,
    "ab" * 3000,
    "why why whyever, why?",
]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    KEY key_ fields id words grams template hash fingerprint component_id group salt family license paragraph
    n_tokens n_words kept score lang_pred piece_ids shard start contaminated item_id
""".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate a text of synthetic words, twelve per line."""
    rng = random.Random(f"{lang} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate short random strings from the characters most likely to expose token splitting and merging bugs."""
    rng = random.Random(0)
    alphabet = [
        *"   \n\t\r\u00a0\u2003\u2581aabes'1.,_-|é日😀",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 25))) for _ in range(count)]


def documents(spark: SparkSession, texts, langs=None, ids=None) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs from 0 unless `ids` is given."""
    texts = list(texts)
    rows = zip(
        ids or range(len(texts)), texts, langs or ["en"] * len(texts), strict=True
    )
    return create_dataframe(
        spark,
        CORPUS_TABLES["documents"],
        [(*row, "web", len(row[1] or "")) for row in rows],
    )


def benchmark(spark: SparkSession, texts) -> DataFrame:
    return create_dataframe(spark, CORPUS_TABLES["benchmark"], enumerate(texts))


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    """Collect one column's values, sorted by the `order_by` column."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with a null in every column, an empty text, a very long text and a duplicate row.

    Four of the distinct texts are clean.
    """
    rows = [
        (1, generate_text(1, 80), "en", "web", 1),
        (1, generate_text(1, 80), "en", "web", 1),
        (2, generate_text(2, 80), None, None, None),
        (3, None, "en", "web", 0),
        (4, "", "de", "web", 0),
        (5, generate_text(5, 30_000, "de"), "de", "web", 1),
        (None, generate_text(6, 80), "en", "web", 1),
        (None, None, None, None, None),
    ]
    return create_dataframe(spark, CORPUS_TABLES["documents"], rows)
