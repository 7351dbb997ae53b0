"""Quality filters that compare a document's histograms with references for its language.

Prose in a given language has similar character-class and common-word distributions regardless of
topic. Symbol noise, all-caps text and keyword lists deviate from them.
Histograms are compared by base-2 Jensen-Shannon distance, which ranges from 0 to 1.

Only built-in expressions are used. Evaluation needs no shuffle, since the references are small
enough to embed in the query plan.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.columns import (
    NOT_SPACE,
    SPACE,
    let,
    unpack_row,
    text_or_empty,
    pack_row,
    words,
)
from corate.plans.ordering import top_k
from corate.plans.scratch import materialize, scratch_scope
from corate.plans.skew import size_aware_join

# A character belongs to the first class that matches it. Unmatched characters form one more class.
CHARACTER_CLASSES = {
    "a to z": "[a-z]",
    "space": SPACE,
    "symbol": "[#*$%&|<>]",
    "punctuation": "[-.,:;'\"()‘’“”«»、。，]",
    "capital": r"\p{Lu}",
    "other letter": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
}
# A word counts as repeated if it is in an n-gram of this length that recurs in the same text.
REPEAT_WINDOW = 8
MAX_LANGUAGES = 1000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    "base_failed",
    "kept",
    "reference_lang",
    "char_distance",
    "word_distance",
)
_MATCH_TYPE = (
    "struct<lacks_words: boolean, excess: double, reference_lang: string, char_distance: double, "
    "word_distance: double>"
)
_REFERENCES_TYPE = (
    "array<struct<lang: string, char_shares: array<double>, common_words: array<string>, "
    "word_shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions over character classes and common words.

    The last entry of each distribution is the proportion of all other characters or words.
    """

    lang: str | None
    char_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Short texts have more sampling noise, so a squared distance may exceed its squared threshold by
    ``noise`` times the number of histogram bins per word. Below ``min_words_compared``, common-word
    counts are too small to be reliable, and only the character distance is checked.

    That tolerance alone would accept a short text with no common words. So a text of at least
    ``min_words_compared`` words must contain a common word of its labeled language. To match
    another language, it needs ``min_common_ratio`` of that language's expected common-word count.
    Only unlabeled texts that are too short to compare are exempt.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2
    min_words_compared: int = 50
    noise: float = 0.5
    min_common_ratio: float = 0.25


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RESULT_COLUMNS`` to rows of (text, lang).

    ``base_failed`` flags texts that are too short or too repetitive. Any other text is ``kept`` if
    both its distances to a reference are within the thresholds and it contains enough of that
    reference's common words. The reference for its own ``lang`` is tried first, then the others,
    so a clean text with a wrong or null label is evaluated against its actual language.
    A text whose label has no reference skips this comparison and is kept, with null distances.
    If ``references`` is omitted, they are fitted on ``docs``.

    Null and empty texts have no words and fail. Long texts are processed in full, in O(n log n)
    time. Rows are evaluated independently, so ids and duplicate rows do not matter. Other columns
    pass through, unless they share a name with an output column. Empty input returns no rows.
    """
    references = fit_references(docs) if references is None else references
    rows = docs.select(pack_row(), text_or_empty(), "lang")

    def compute_metrics(tokens: Column, class_counts: Column) -> Column:
        count_by_class = dict(
            zip(
                CHARACTER_CLASSES,
                map(class_counts.getItem, range(len(CHARACTER_CLASSES))),
            )
        )
        counts = [
            F.size(tokens),
            _array_sum(class_counts) - count_by_class["space"],
            count_by_class["symbol"],
            _count_duplicate_lines(F.col("text")),
            _count_repeated_words(tokens),
        ]
        return F.struct(
            *[
                count.cast("bigint").alias(name)
                for name, count in zip(COUNT_COLUMNS, counts)
            ],
            _best_match(tokens, class_counts, references, rules).alias("match"),
        )

    metrics = let(
        words(F.col("text")),
        lambda tokens: let(
            count_character_classes(F.col("text")),
            lambda counts: compute_metrics(tokens, counts),
        ),
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    evaluated = (
        # Use a generator so the metrics are computed once, even if the result is filtered later.
        rows.select("row", F.inline(F.array(metrics)))
        .withColumn(
            "base_failed", F.expr(f"n_words < {rules.min_words} OR {too_repetitive}")
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.isnull("match") | _is_acceptable_match(F.col("match"))),
        )
        .select("*", "match.*")
    )
    return unpack_row(evaluated, *COUNT_COLUMNS, *RESULT_COLUMNS)


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rows = docs.select(pack_row(), "text", "lang")
    return unpack_row(evaluate_quality(rows, references, rules).where("kept"))


def fit_references(
    docs: DataFrame, n_common: int = 16, min_words: int = 2000
) -> list[LanguageReference]:
    """Fit reference histograms for each ``lang`` with at least ``min_words`` across its texts.

    Unlabeled texts may be in any language, so they get a reference only if no label qualifies. Each
    distinct text counts once per language, so that duplicates cannot bias its reference.
    """
    # Duplicates are identical in every input column read here, so salt hot keys by partition id.
    digest = F.xxhash64("lang", "text").alias("digest")
    partition_id = F.spark_partition_id().alias("part")
    texts = docs.select("lang", text_or_empty(), digest, partition_id)
    with scratch_scope(docs.sparkSession):
        duplicates = texts.groupBy("digest").count().where("count > 1")
        weighted = size_aware_join(
            texts, duplicates, "digest", "left", frequency="count"
        ).selectExpr("lang", "text", "1 / coalesce(count, 1) AS weight")
        word_counts = materialize(
            weighted.select(
                "lang", "weight", F.explode(words(F.col("text"))).alias("word")
            )
            .groupBy("lang", "word")
            .agg(_weighted_sum(F.lit(1)).alias("n"))
        )
        word_totals = word_counts.groupBy("lang").agg(
            F.round(F.sum("n"), 3).alias("n_words")
        )
        word_totals = dict(
            word_totals.where(F.col("n_words") >= min_words).take(MAX_LANGUAGES + 1)
        )
        if len(word_totals) > MAX_LANGUAGES:
            raise ValueError(f"the lang column names over {MAX_LANGUAGES} languages")
        languages = sorted(word_totals.keys() - {None}) or list(word_totals)
        lang_filter = (
            F.isnull("lang") if None in languages else F.col("lang").isin(languages)
        )
        common_words = _collect_common_words(word_counts.where(lang_filter), n_common)
        class_totals = _collect_class_totals(weighted.where(lang_filter))
    return [
        LanguageReference(
            lang,
            [count / sum(class_totals[lang]) for count in class_totals[lang]],
            list(common_words[lang]),
            _proportions_with_remainder(
                list(common_words[lang].values()), word_totals[lang]
            ),
        )
        for lang in languages
    ]


def count_character_classes(text: Column) -> Column:
    """Count the characters in each of the ``CHARACTER_CLASSES``, followed by the unmatched ones.

    Each class is removed before the next is matched, so most passes scan a short string. Plain
    spaces are removed first, which lets a single match of the first class consume many words.
    """

    def remaining_lengths(remainder: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return F.array(F.length(remainder), F.lit(0))
        stripped = F.regexp_replace(remainder, f"{patterns[0]}+", "")
        next_lengths = let(
            stripped, lambda bound: remaining_lengths(bound, patterns[1:])
        )
        return F.concat(F.array(F.length(remainder)), next_lengths)

    def lengths_to_counts(lengths: Column) -> Column:
        counts = {
            name: lengths[i] - lengths[i + 1]
            for i, name in enumerate([*CHARACTER_CLASSES, None])
        }
        counts["space"] += F.length(text) - lengths[0]
        return F.array(*counts.values())

    patterns = list(CHARACTER_CLASSES.values())
    lengths = let(
        F.replace(text, F.lit(" ")),
        lambda no_spaces: remaining_lengths(no_spaces, patterns),
    )
    return let(lengths, lengths_to_counts)


def jensen_shannon_distance(counts: Column, proportions: Column) -> Column:
    """Return the Jensen-Shannon distance between ``counts`` (not all zero) and ``proportions``."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    observed = let(
        _array_sum(counts), lambda total: F.transform(counts, lambda n: n / total)
    )
    terms = F.zip_with(
        observed, proportions, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _best_match(
    tokens: Column,
    class_counts: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    """Return the first acceptable match, else the closest, ranking ``lacks_words`` matches last."""
    all_refs = F.from_json(
        F.lit(json.dumps([asdict(r) for r in references])), _REFERENCES_TYPE
    )
    same_lang_refs = F.filter(
        all_refs, lambda reference: reference["lang"].eqNullSafe(F.col("lang"))
    )
    other_refs = F.filter(
        all_refs, lambda reference: ~reference["lang"].eqNullSafe(F.col("lang"))
    )
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    n_words = F.size(tokens)

    def adjusted_threshold(max_distance: float, proportions: Column) -> Column:
        return F.sqrt(
            max_distance**2 + rules.noise * (F.size(proportions) - 1) / n_words
        )

    def compare_to_reference(common_tokens: Column, reference: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            return F.size(common_tokens) - F.size(F.array_remove(common_tokens, word))

        def word_distance(counts: Column) -> Column:
            with_remainder = F.array_append(
                counts, n_words - _array_sum(counts).cast("int")
            )
            return jensen_shannon_distance(with_remainder, reference["word_shares"])

        def lacks_common_words(counts: Column) -> Column:
            is_long = n_words >= rules.min_words_compared
            expected_count = n_words * (1 - F.element_at(reference["word_shares"], -1))
            too_few = _array_sum(counts) < rules.min_common_ratio * expected_count
            return F.when(
                reference["lang"].eqNullSafe(F.col("lang")),
                is_long & (_array_sum(counts) == 0),
            ).otherwise((is_long | F.isnotnull("lang")) & too_few)

        def build_match(counts: Column, distances: Column) -> Column:
            char_ratio = distances[0] / adjusted_threshold(
                rules.max_char_distance, reference["char_shares"]
            )
            word_ratio = distances[1] / adjusted_threshold(
                rules.max_word_distance, reference["word_shares"]
            )
            excess = F.greatest(
                char_ratio, F.when(n_words >= rules.min_words_compared, word_ratio)
            )
            return F.struct(
                lacks_common_words(counts).alias("lacks_words"),
                excess.alias("excess"),
                reference["lang"].alias("reference_lang"),
                distances[0].alias("char_distance"),
                distances[1].alias("word_distance"),
            )

        def score_counts(counts: Column) -> Column:
            char_distance = jensen_shannon_distance(
                class_counts, reference["char_shares"]
            )
            return let(
                F.array(char_distance, word_distance(counts)),
                lambda distances: build_match(counts, distances),
            )

        return let(
            F.transform(reference["common_words"], count_occurrences), score_counts
        )

    def search_references(common_tokens: Column) -> Column:
        def update_best(best: Column, reference: Column) -> Column:
            closest = F.least(best, compare_to_reference(common_tokens, reference))
            return F.when(_is_acceptable_match(best), best).otherwise(closest)

        return F.aggregate(
            F.concat(same_lang_refs, other_refs),
            F.lit(None).cast(_MATCH_TYPE),
            update_best,
        )

    can_evaluate = (n_words > 0) & (F.isnull("lang") | (F.size(same_lang_refs) > 0))
    return F.when(
        can_evaluate,
        let(F.filter(tokens, lambda word: word.isin(vocabulary)), search_references),
    )


def _is_acceptable_match(match: Column) -> Column:
    return ~match["lacks_words"] & (match["excess"] <= 1)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(lines, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated windows. Window strings are built only if hashes repeat."""
    n_windows = F.size(tokens) - (REPEAT_WINDOW - 1)

    def shift_left(values: Column, offset: int) -> Column:
        return F.slice(values, offset + 1, F.size(values))

    def hash_ngrams(length: int) -> Column:
        if length == 1:
            return tokens
        half = length // 2
        return let(
            hash_ngrams(length - half),
            lambda hashes: F.zip_with(
                hashes, shift_left(hashes, half), lambda a, b: F.xxhash64(a, b)
            ),
        )

    def build_window(start: Column) -> Column:
        window = F.concat_ws(" ", *[tokens[start + i] for i in range(REPEAT_WINDOW)])
        return F.struct(window.alias("window"), start.alias("start"))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)["window"]
            next_window = F.get(sorted_windows, i + 1)["window"]
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.zip_with(
            starts, shift_left(starts, 1), lambda start, next_start: next_start - start
        )
        return _array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))
        )

    n_distinct = F.size(
        F.array_distinct(F.slice(hash_ngrams(REPEAT_WINDOW), 1, n_windows))
    )
    windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), n_windows - 1), build_window)
    )
    return (
        F.when(n_windows < 2, 0)
        .when(n_distinct == n_windows, 0)
        .otherwise(let(let(windows, find_repeated_starts), count_covered_words))
    )


def _collect_class_totals(weighted: DataFrame) -> dict[str | None, list[float]]:
    counts = F.explode(F.array(count_character_classes(F.col("text")))).alias("counts")
    sums = [
        _weighted_sum(F.col("counts")[i]) for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    totals = (
        weighted.select("lang", "weight", counts).groupBy("lang").agg(F.array(*sums))
    )
    return dict(totals.collect())


def _collect_common_words(
    counts: DataFrame, n_common: int
) -> Mapping[str | None, dict[str, float]]:
    common_words = defaultdict(dict)
    ranked = top_k(counts, ["lang"], "n DESC, word", n_common).collect()
    for row in sorted(ranked, key=lambda row: row.rank_no):
        common_words[row.lang][row.word] = row.n
    return common_words


def _proportions_with_remainder(counts: list[float], total: float) -> list[float]:
    return [count / total for count in [*counts, max(total - sum(counts), 0)]]


def _weighted_sum(value: Column) -> Column:
    # Round so that floating-point summation order cannot break a tie.
    return F.round(F.sum(value * F.col("weight")), 3)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
