"""Detect benchmark contamination in a corpus, including variants with different numbers, names and units.

Items and documents are normalized to templates, then joined on n-gram hashes computed over both the template and the
plain words. N-grams that match at the same offset form a run. A run counts only if its slot bindings are consistent:
each name or number in the item must map to a single name or number in the document, which may span several words.

The corpus is processed with built-in Spark functions only, and document text is never shuffled. A size-bounded Bloom
filter is applied map-side to discard n-grams that do not occur in the benchmark.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName, named
from sensorframe.llm.rows import document_key, text_or_empty, unique_column_name
from sensorframe.llm.tables import read_corpus_table, read_documents
from sensorframe.llm.templates import NAME, canonicalise, is_slot
from sensorframe.operators.lookup import broadcast_if_small, join_group_aggregates
from sensorframe.sources.scratch import materialize


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and settings for leak detection."""

    # N-gram size in words. A shorter item is treated as a single n-gram.
    window: int = 8
    # Shorter items, such as a bare answer, are skipped because their matches are indistinguishable from chance.
    min_item_words: int = 5
    # A document leaks an item if it reaches this word count or this coverage. A substituted slot counts as one word.
    min_words: int = 13
    min_coverage: float = 0.8
    # Minimum fraction of non-conflicting slot bindings in a run. Two equal numbers may differ in a variant.
    min_consistency: float = 0.75
    # The Bloom filter has at most 2 ** filter_bits blocks of 64 bits; 20 is enough for about ten million n-grams.
    filter_bits: int = 20

    def is_leak(self, matched_words: Column, coverage: Column) -> Column:
        return (matched_words >= self.min_words) | (coverage >= self.min_coverage)


def _hash_ngrams(texts: DataFrame, widths: Column) -> DataFrame:
    """Compute the ``hash`` of every n-gram of each width, over both the template and the plain words.

    Each n-gram also has its ``template``, its ``words``, and the ``bounds`` of its terms as word positions. Whole-stage
    codegen evaluates these only for rows that pass the next join; a lambda after the explode would prevent that.
    """
    forms = ["template", "words"]
    pos = F.col("place")
    width = F.col("width")
    is_plain = F.col("is_plain")
    n_ngrams = F.size("words") - width + 1

    def hash_ngram(form: str) -> Column:
        term_hashes = F.col(f"hashed_{form}")
        ngram_hash = F.xxhash64(
            F.lit(forms.index(form)), F.slice(term_hashes, pos, width)
        )
        return F.when(pos + width - 1 <= F.size(term_hashes), ngram_hash)

    start, stop = (
        F.when(is_plain, index).otherwise(F.get("starts", index - 1))
        for index in (pos, pos + width)
    )
    bounds = F.when(is_plain, F.sequence(pos, pos + width)).otherwise(
        F.slice("starts", pos, width + 1)
    )
    ngram_columns = {
        "template": F.when(~is_plain, F.slice("template", pos, width)),
        "words": F.slice("words", start, stop - start),
        "bounds": bounds,
    }
    return (
        texts.withColumns(
            {
                f"hashed_{form}": F.transform(form, lambda word: F.xxhash64(word))
                for form in forms
            }
        )
        .withColumn("width", F.explode(widths))
        .withColumn(
            "place", F.explode(F.when(n_ngrams > 0, F.sequence(F.lit(1), n_ngrams)))
        )
        .select(
            "*", F.posexplode(F.array(*map(hash_ngram, forms))).alias("form", "hash")
        )
        .filter(F.isnotnull("hash"))
        .withColumn("is_plain", F.col("form") == forms.index("words"))
        .select("key", "place", "width", "hash", "is_plain", *named(ngram_columns))
    )


def _benchmark_ngrams(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the benchmark n-grams to search for, each with its slot count in ``n_slots``."""
    texts = benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    items = canonicalise(texts, document_key("item_id", "text"), F.col("text"))
    key_with_sizes = (
        F.col("key")
        .withField("n_words", F.size("words"))
        .withField("n_terms", F.size("template"))
    )
    widths = F.array_distinct(
        F.array(
            *(
                F.least(F.size(form), F.lit(rules.window))
                for form in ("words", "template")
            )
        )
    )
    width = F.col("width")
    is_plain = F.col("is_plain")
    item_length = F.when(is_plain, F.col("key.n_words")).otherwise(F.col("key.n_terms"))
    is_max_width = width == F.least(item_length, F.lit(rules.window))
    return (
        _hash_ngrams(items.withColumn("key", key_with_sizes), widths)
        .filter(is_max_width & (width >= min(rules.min_item_words, rules.window)))
        .withColumn(
            "n_slots",
            F.when(is_plain, 0).otherwise(F.size(F.filter("template", is_slot))),
        )
        .withColumnsRenamed(
            {
                "key": "item",
                **{name: f"item_{name}" for name in ("place", "words", "bounds")},
            }
        )
    )


def _count_distinct_positions(positions: ColumnOrName) -> Column:
    """Count the distinct positions across a group's position arrays for a single item."""
    return F.size(F.array_distinct(F.flatten(F.collect_set(F.sort_array(positions)))))


def _coverage() -> Column:
    """Return the fraction of the ``item`` covered by ``n_matched`` terms that span ``n_spanned`` of its words."""
    n_matched = F.col("n_matched")
    return n_matched / (n_matched + F.col("item.n_words") - F.col("n_spanned"))


def _flag_common_phrases(item_ngrams: DataFrame, rules: LeakRules) -> DataFrame:
    """Set ``is_stock`` on the n-grams an item shares with other items, unless together they reach the leak threshold.

    Slot-only n-grams count as shared and are always flagged, since they can never form a leak on their own.
    """
    with_shared = join_group_aggregates(
        item_ngrams, ["hash"], {"is_shared": F.min("item") != F.max("item")}
    )
    is_all_slots = F.col("n_slots") == F.col("width")
    is_shared = F.col("is_shared") | is_all_slots
    bounds = F.col("item_bounds")
    coverage_aggs = {
        "n_matched": _count_distinct_positions(
            F.when(is_shared, F.slice(bounds, 1, F.col("width")))
        ),
        "n_spanned": _count_distinct_positions(
            F.when(is_shared, F.sequence(bounds[0], bounds[F.col("width")] - 1))
        ),
    }
    could_leak = rules.is_leak(F.col("n_matched"), _coverage())
    with_coverage = join_group_aggregates(with_shared, ["item"], coverage_aggs)
    return with_coverage.select(
        *item_ngrams.columns,
        (is_all_slots | (is_shared & ~could_leak)).alias("is_stock"),
    )


def _match_ngrams(doc_ngrams: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Join document and item n-grams on their hash, for all candidate (document, item) pairs.

    A common phrase like "which of the following is the most likely" would cause a many-to-many join explosion, so
    common n-grams are only joined for pairs that already match on a distinctive n-gram.
    """
    distinctive_matches = doc_ngrams.join(
        item_ngrams.filter(~F.col("is_stock")), "hash"
    )
    pairs = distinctive_matches.select("key", "item").distinct()
    return distinctive_matches.unionByName(
        pairs.join(item_ngrams.filter("is_stock"), "item").join(
            doc_ngrams, ["key", "hash"]
        )
    )


def _apply_bloom_filter(
    doc_ngrams: DataFrame, item_ngrams: DataFrame, filter_bits: int
) -> DataFrame:
    """Apply a blocked Bloom filter. A hash's high bits select a 64-bit block; its low bits select three bits in it."""
    block = F.shiftrightunsigned("hash", 64 - filter_bits)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    blocks = item_ngrams.groupBy(block.alias("block")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_contain = (block == F.col("block")) & (
        bitmask.bitwiseAND(F.col("bits")) == bitmask
    )
    return doc_ngrams.join(F.broadcast(blocks), might_contain, "left_semi")


def _slot_binding(slot: Column) -> Column:
    return F.struct(
        slot["type"].alias("type"),
        *(F.xxhash64(slot[side]).alias(side) for side in ("was", "now")),
    )


def _drop_boundary_duplicates(slots: Column, first: Column, last: Column) -> Column:
    """Drop slots at a run's `first` and `last` positions that duplicate another slot, ignoring their outer words.

    A boundary slot can include adjacent words outside the match, as in "Question: Omar has" or "left for Omar? Answer:".
    """

    def trim_outer_words(slot: Column, side: str, n: Column) -> Column:
        words, pos = slot[side], slot["place"]
        return (
            F.when(pos == first, F.slice(words, -n, n))
            .when(pos == last, F.slice(words, 1, n))
            .otherwise(words)
        )

    def values_match(slot: Column, other: Column, side: str) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.size(slot[side]), F.size(other[side])))
        return F.exists(
            lengths,
            lambda n: trim_outer_words(slot, side, n)
            == trim_outer_words(other, side, n),
        )

    def is_duplicate(slot: Column, other: Column) -> Column:
        # If the two boundary slots only duplicate each other, keep the last one.
        is_comparable = ~other["place"].isin(slot["place"], first) & (
            other["type"] == slot["type"]
        )
        return (
            is_comparable
            & values_match(slot, other, "was")
            & values_match(slot, other, "now")
        )

    def should_keep(slot: Column) -> Column:
        return ~slot["place"].isin(first, last) | ~F.exists(
            slots, lambda other: is_duplicate(slot, other)
        )

    return F.filter(slots, should_keep)


def _binding_consistency(bindings: Column) -> Column:
    """Return the fraction of distinct (type, item value, document value) bindings that do not conflict.

    Bindings conflict if one item value maps to several document values, or several item names map to one document name.
    """

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    n_one_to_many = count_duplicates(F.arrays_zip(bindings["type"], bindings["was"]))
    n_many_to_one = count_duplicates(
        F.filter(bindings, lambda binding: binding["type"] == NAME)["now"]
    )
    return 1 - F.coalesce(
        F.try_divide(F.greatest(n_one_to_many, n_many_to_one), F.size(bindings)),
        F.lit(0),
    )


def _runs(matches: DataFrame, rules: LeakRules) -> DataFrame:
    """Group n-gram matches into runs and keep those with consistent slot bindings.

    ``places`` holds the item positions where a run's terms start, and ``spanned`` all item positions they cover.
    ``item_fixed`` and ``fixed`` hold the positions of non-slot template terms in the item and document. Template runs
    with no such terms would match any numeric table and are dropped. Each run is also evaluated without its slot-dense
    n-grams, so conflicts in those do not mask the rest of the match.
    """
    term_idx = F.col("step")
    is_plain = F.col("is_plain")
    is_slot_dense = 2 * F.col("n_slots") > F.col("width")
    with_dense = F.when(is_plain | is_slot_dense, F.lit([True])).otherwise(
        F.lit([True, False])
    )

    def get_term_words(words_column: str, bounds: Column) -> Column:
        return F.slice(
            words_column,
            bounds[term_idx] - bounds[0] + 1,
            bounds[term_idx + 1] - bounds[term_idx],
        )

    term = F.col("template")[term_idx]
    item_bounds = F.col("item_bounds")
    slot_values = {
        "was": get_term_words("item_words", item_bounds),
        "now": get_term_words("words", F.col("bounds")),
    }
    slot = F.struct(
        *named({"place": item_bounds[term_idx], "type": term, **slot_values})
    )
    deduped_slots = _drop_boundary_duplicates(
        F.col("slots"), F.col("first_place"), F.col("last_place")
    )
    is_consistent, is_consistent_after_dedup = (
        _binding_consistency(bindings) >= rules.min_consistency
        for bindings in (
            F.col("bindings"),
            F.array_distinct(F.transform(deduped_slots, _slot_binding)),
        )
    )
    return (
        matches.withColumn("with_dense", F.explode(with_dense))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .groupBy(
            "key",
            "item",
            "is_plain",
            "with_dense",
            (F.col("place") - F.col("item_place")).alias("offset"),
        )
        .agg(
            F.collect_set(item_bounds[term_idx]).alias("places"),
            F.collect_set(F.when(~is_slot(term), item_bounds[term_idx])).alias(
                "item_fixed"
            ),
            F.collect_set(F.when(~is_slot(term), F.col("bounds")[term_idx])).alias(
                "fixed"
            ),
            F.flatten(
                F.collect_set(
                    F.sequence(item_bounds[term_idx], item_bounds[term_idx + 1] - 1)
                )
            ).alias("spanned"),
            F.collect_set(F.when(is_slot(term), _slot_binding(slot))).alias("bindings"),
            F.collect_set(F.when(is_slot(term), slot)).alias("slots"),
            F.min(item_bounds[term_idx]).alias("first_place"),
            F.max(item_bounds[term_idx]).alias("last_place"),
        )
        .filter(is_plain | (F.size("fixed") > 0))
        .filter(is_consistent | is_consistent_after_dedup)
    )


def _detect_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules,
    id_column: str,
    text_column: str,
) -> DataFrame:
    item_ngrams = materialize(
        _flag_common_phrases(materialize(_benchmark_ngrams(benchmark, rules)), rules)
    )
    widths = item_ngrams.agg(F.collect_set("width")).first()[0]
    texts = canonicalise(
        documents, document_key(id_column, text_column), text_or_empty(text_column)
    )
    doc_ngrams = _hash_ngrams(texts, F.lit(widths).cast("array<int>")).drop(
        "width", "is_plain", "template"
    )
    runs = _runs(
        _match_ngrams(
            materialize(
                _apply_bloom_filter(doc_ngrams, item_ngrams, rules.filter_bits)
            ),
            item_ngrams,
        ),
        rules,
    )
    match_counts = runs.groupBy("key", "item").agg(
        _count_distinct_positions("places").alias("n_matched"),
        _count_distinct_positions("spanned").alias("n_spanned"),
        F.least(
            _count_distinct_positions("item_fixed"), _count_distinct_positions("fixed")
        ).alias("n_fixed"),
        _count_distinct_positions(F.when(F.col("is_plain"), F.col("places"))).alias(
            "n_verbatim"
        ),
    )
    n_matched = F.col("n_matched")
    # Slots alone are weak evidence, so the overall match needs half an n-gram of non-slot words or a verbatim part.
    width = F.least("item.n_terms", F.lit(rules.window))
    is_specific = (2 * F.col("n_fixed") >= width) | (F.col("n_verbatim") > 0)
    return match_counts.filter(
        is_specific & rules.is_leak(n_matched, _coverage())
    ).select(
        "key",
        F.col("item.id").alias("item_id"),
        n_matched.alias("matched_words"),
        _coverage().alias("coverage"),
        (F.col("n_verbatim") < n_matched).alias("reparameterised"),
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per (document, leaked item) pair. `benchmark` must have ``item_id`` and ``text`` columns.

    ``matched_words`` and ``coverage`` measure how much of the item matched, and ``reparameterised`` flags matches with
    different slot values. Text is never truncated. Null and empty texts on either side match nothing. Rows are keyed
    by id and text: duplicates count once, and a null id is reported as null. The result is empty if either input is
    empty. Other columns are ignored, regardless of their names.
    """
    leaks = _detect_leaks(documents, benchmark, rules, id_column, text_column)
    return leaks.select(F.col("key.id").alias(id_column), *leaks.drop("key").columns)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Aggregate `find_leaks` per distinct id, including null, into ``contaminated``, ``n_items`` and max coverage."""
    leaks = find_leaks(documents, benchmark, rules, id_column, text_column)
    return (
        documents.select(id_column)
        .unionByName(leaks, allowMissingColumns=True)
        .groupBy(id_column)
        .agg(
            (F.count("coverage") > 0).alias("contaminated"),
            F.count("coverage").alias("n_items"),
            F.coalesce(F.max("coverage"), F.lit(0.0)).alias("coverage"),
            (F.count_if("reparameterised") > 0).alias("reparameterised"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a leak. Duplicates of clean rows are kept and columns are unchanged."""
    join_key = unique_column_name(documents, "key")
    leaks = _detect_leaks(documents, benchmark, rules, id_column, text_column)
    leak_keys = broadcast_if_small(
        materialize(leaks.select(F.col("key").alias(join_key)).distinct())
    )
    return (
        documents.withColumn(join_key, document_key(id_column, text_column))
        .join(leak_keys, join_key, "left_anti")
        .drop(join_key)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document leaks benchmark items, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
