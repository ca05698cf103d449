"""Heuristic quality filters, applied as a cascade that short-circuits on the first rule to reject a text.

Each rule's cost and selectivity are profiled on a sample, and rules are ordered by rejections per unit cost. The order
only affects how early a text is rejected and which rule is reported, never whether the text is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.rows import sample_approx, with_struct_fields
from sensorframe.llm.tables import read_documents
from sensorframe.llm.workers import map_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
_LOWERCASE = _UPPERCASE.lower()


class Text:
    """Lazily computed quality metrics for a single text. Words are delimited by ASCII whitespace."""

    def __init__(self, text: str):
        self._n_chars = len(text)
        self._data = text.encode()

    def count_of(self, characters: bytes) -> int:
        """Count occurrences of the given ASCII characters in the text."""
        return len(self._data) - len(self._data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self._data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self._data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return self._n_chars - self.count_of(_WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by trigrams that occur more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return 3 + sum(
            min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
        )

    @cached_property
    def n_letterless_words(self) -> int:
        return sum(
            not any(map(str.isalpha, word.decode()))
            for word in self.words
            if not word.islower()
        )

    @cached_property
    def n_top_word(self) -> int:
        """Number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)


Rules = Mapping[str, Callable[[Text], bool]]

# Each rule returns True to reject a text. Most follow Rae et al., "Scaling Language Models" (2021), appendix A.
RULES: Rules = {
    "few_words": lambda text: text.n_words < MIN_WORDS,
    "repeated_windows": lambda text: 100 * text.n_repeat_words
    > MAX_REPEAT_PERCENT * text.n_words,
    "repeated_lines": lambda text: text.n_dup_lines > max(2, 0.3 * len(text.lines)),
    "repeated_word": lambda text: text.n_top_word > 0.3 * text.n_words,
    "word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 12 * text.n_words,
    "symbols": lambda text: text.n_symbols > 0.03 * text.word_chars,
    "letterless_words": lambda text: text.n_letterless_words > 0.2 * text.n_words,
    "capitals": lambda text: text.count_of(_UPPERCASE)
    > max(text.count_of(_LOWERCASE), 0.3 * text.word_chars),
}


class RuleProfile(NamedTuple):
    """Profiling results for a sample: mean runtime per rule, and text counts per exact set of failed rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def selectivity(self, rule: str) -> float:
        """Return the fraction of the sample that the rule rejects."""
        n_rejected = sum(
            count
            for failed_rules, count in self.outcomes.items()
            if rule in failed_rules
        )
        return n_rejected / max(sum(self.outcomes.values()), 1)

    def cascade(self) -> list[str]:
        """Order rules greedily by rejections per second on texts that pass earlier rules, breaking ties by cost."""
        if not self.seconds:
            return []
        best = max(
            self.seconds,
            key=lambda rule: (
                self.selectivity(rule) / self.seconds[rule],
                -self.seconds[rule],
            ),
        )
        remaining = RuleProfile(
            {rule: cost for rule, cost in self.seconds.items() if rule != best},
            {
                failed_rules: count
                for failed_rules, count in self.outcomes.items()
                if best not in failed_rules
            },
        )
        return [best, *remaining.cascade()]


def profile_rules(
    documents: DataFrame,
    rules: Rules = RULES,
    text_column: str = "text",
    sample_size: int = 2000,
) -> RuleProfile:
    """Profile the rules on about `sample_size` documents, timing each in isolation along with the metrics it needs."""

    def time_rule(predicate: Callable[[Text], bool], text: Text) -> dict:
        start_time = time.perf_counter()
        return {
            "rejects": bool(predicate(text)),
            "seconds": time.perf_counter() - start_time,
        }

    def profile_batch(texts: pa.Array) -> pa.Array:
        trials = [
            [time_rule(predicate, Text(text)) for predicate in rules.values()]
            for text in texts.to_pylist()
        ]
        return pa.array(
            trials,
            pa.list_(pa.struct({"rejects": pa.bool_(), "seconds": pa.float64()})),
        )

    trials = map_texts(
        text_column, profile_batch, "array<struct<rejects: boolean, seconds: double>>"
    ).alias("trials")
    total_seconds = F.array(
        *(F.sum(F.col("trials")[i]["seconds"]) for i in range(len(rules)))
    )
    groups = (
        sample_approx(documents, sample_size)
        .select(trials)
        .groupBy(F.col("trials.rejects").alias("rejects"))
        .agg(F.count("*").alias("texts"), total_seconds.alias("seconds"))
        .collect()
    )
    n_texts = max(sum(group.texts for group in groups), 1)
    return RuleProfile(
        {
            rule: max(sum(group.seconds[i] for group in groups) / n_texts, 1e-9)
            for i, rule in enumerate(rules)
        },
        {
            frozenset(
                rule for rule, failed in zip(rules, group.rejects) if failed
            ): group.texts
            for group in groups
        },
    )


def _apply_rule_cascade(
    documents: DataFrame,
    rules: Rules,
    measures: Sequence[str],
    text_column: str,
    sample_size: int,
) -> Column:
    rule_order = profile_rules(documents, rules, text_column, sample_size).cascade()
    result_type = pa.struct(
        {
            **dict.fromkeys(measures, pa.int64()),
            "kept": pa.bool_(),
            "rejected_by": pa.string(),
        }
    )

    def evaluate_text(text: Text) -> tuple:
        rejected_by = next((rule for rule in rule_order if rules[rule](text)), None)
        return (
            *(getattr(text, measure) for measure in measures),
            rejected_by is None,
            rejected_by,
        )

    return map_texts(
        text_column,
        lambda texts: pa.array(
            [evaluate_text(Text(text)) for text in texts.to_pylist()], result_type
        ),
        "".join(f"{measure} long, " for measure in measures)
        + "kept boolean, rejected_by string",
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Rules = RULES,
    measures: Sequence[str] = (),
    text_column: str = "text",
    sample_size: int = 2000,
) -> DataFrame:
    """Add the `Text` metrics named in `measures`, a ``kept`` flag, and ``rejected_by`` (the first failed rule).

    Rule order comes from profiling about `sample_size` documents, so ``rejected_by`` may vary between runs for a text
    that fails several rules. Texts are never truncated. Null is treated as an empty string, which has all-zero metrics
    and fails the minimum word count. Rows are evaluated independently, so duplicates and null ids are preserved, and
    empty input produces empty output. Other columns pass through unless an added column has the same name.
    """
    return with_struct_fields(
        documents,
        _apply_rule_cascade(documents, rules, measures, text_column, sample_size),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Rules = RULES,
    text_column: str = "text",
    sample_size: int = 2000,
) -> DataFrame:
    """Filter to the rows that pass `evaluate_quality`, leaving their columns unchanged."""
    return documents.filter(
        _apply_rule_cascade(documents, rules, (), text_column, sample_size)["kept"]
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is too short or repetitive, and whether it passes all rules."""
    quality_df = evaluate_quality(
        read_documents(spark, data_dir), measures=BASE_MEASURES
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return quality_df.select(
        "doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )
