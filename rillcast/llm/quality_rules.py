"""Quality rules that compare each document's histograms with per-language reference distributions, in pure Spark SQL.

A single scan profiles the texts: base counts, a character class histogram and a common word histogram. The references
are fitted to those profiles, and a document is rejected if its Jensen-Shannon distance from them is too large.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.functions.columns import quoted
from rillcast.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    text_or_empty,
    split_words,
)
from rillcast.llm.steps import stored

# The most frequent function words of each language, in alphabetical order.
COMMON_WORDS = {
    "de": "auf das dem den der des die ein für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as be by for from in is it of on that the this to was with".split(),
    "es": "al con de del el en la las los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

# Uppercase letters, digits and punctuation. Lowercase or uncased letters, whitespace and the rest are counted separately.
_CHAR_CLASS_PATTERNS = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:'"()\-""")
_PLAIN_CHARS_PATTERN = r"[\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_SYMBOLS = r"#*$%&|<>"
_NGRAM_SIZE = 3
# The ISO 639 code for multiple languages.
_ALL_LANGUAGES = "mul"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for :func:`apply_rules`.

    Histograms of short documents have more sampling noise, so each distance limit is widened to
    sqrt(limit² + ``noise`` / words). Fitting a language's reference requires ``min_reference_docs`` documents
    after near-duplicate removal.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.30
    noise: float = 1.5
    min_reference_docs: int = 10


@dataclass(frozen=True)
class LanguageReference:
    """A language's expected character class and common word distributions. The last word bin covers all other words."""

    char_shares: list[float]
    word_shares: list[float]


def apply_rules(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    rules: QualityThresholds = QualityThresholds(),
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
    references: Mapping[str, LanguageReference] | None = None,
) -> DataFrame:
    """Return quality metrics for each row of ``docs`` (text, lang), with the ``keep`` columns in a ``doc`` struct.

    The metrics are n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too short or repetitive),
    char_distance, word_distance and kept. Distances range from 0 to 1 and use the nearest reference among the
    document's own language and those in ``common_words``. Tags such as EN and en-US are normalized to en. If
    ``references`` is omitted, one is fitted per language with enough documents, falling back to a single pooled
    reference if no language qualifies.

    For a language without a reference, char_distance uses the nearest of all references, and word_distance compares
    only the total fraction of common words. If the language has no common word list either, word_distance is null.

    Null text is treated as empty, has null distances and is rejected. If the corpus is too small for any reference,
    distances are null and only the base rules apply. Duplicate rows get the same result, and empty input returns no rows.
    """
    bins = sorted({word for words in common_words.values() for word in words})
    doc = F.struct(*map(quoted, docs.columns if keep is None else keep)).alias("doc")
    lang = _normalize_language_tag(
        F.col("lang"), [*common_words, *(references or ())]
    ).alias("lang")
    profiles = _compute_profiles(
        docs.select(doc, lang, text_or_empty().alias("text")), bins
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    profiles = profiles.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )
    profiles = stored(profiles, "profiles")
    if references is None:
        pooled_profiles = profiles.withColumn("lang", F.lit(_ALL_LANGUAGES))
        min_docs = rules.min_reference_docs
        references = fit_references(profiles, min_docs) or fit_references(
            pooled_profiles, min_docs
        )

    def exceeds_limit(distance_col: str, limit: float) -> Column:
        adjusted_limit = F.sqrt(limit**2 + F.try_divide(F.lit(rules.noise), "n_words"))
        return F.coalesce(F.col(distance_col) > adjusted_limit, F.lit(False))

    is_outlier = exceeds_limit(
        "char_distance", rules.max_char_distance
    ) | exceeds_limit("word_distance", rules.max_word_distance)
    return (
        profiles.withColumns(_reference_distances(references, list(common_words)))
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .drop("lang", "family", "char_counts", "word_counts")
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, unchanged."""
    return apply_rules(docs, rules=rules).filter("kept").select("doc.*")


def fit_references(profiles: DataFrame, min_docs: int) -> dict[str, LanguageReference]:
    """Fit a reference for each language to the profiles that pass the base rules.

    Profiles are deduplicated by ``family``, a MinHash that duplicates and near-duplicates usually share. Each reference
    averages the histograms whose plain letter ratio is in the interquartile range, which excludes most low-quality text.
    """
    deduplicated = (
        profiles.filter("NOT base_failed AND n_words > 0")
        .groupBy("lang", "family")
        .agg(F.max(F.struct("char_counts", "word_counts")).alias("counts"))
        .select(
            "lang",
            *(
                _normalize_counts(F.col(f"counts.{kind}_counts")).alias(kind)
                for kind in ("char", "word")
            ),
        )
        .withColumn("letters", F.round(F.col("char")[0], 3))
    )
    quartiles = deduplicated.groupBy("lang").agg(
        F.count("*").alias("size"),
        F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY letters) AS low"),
        F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY letters) AS high"),
    )

    # Average as decimals so that the result does not depend on row order.
    means = (
        deduplicated.join(
            F.broadcast(quartiles.filter(F.col("size") >= min_docs)), "lang"
        )
        .filter("letters BETWEEN low AND high")
        .select(
            "lang",
            F.size("char").alias("classes"),
            F.posexplode(F.concat("char", "word")),
        )
        .groupBy("lang", "classes", "pos")
        .agg(F.avg(F.col("col").cast("decimal(18, 12)")).cast("double").alias("share"))
        .groupBy("lang", "classes")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "share"))).share)
    )
    return {
        lang: LanguageReference(shares[:n_classes], shares[n_classes:])
        for lang, n_classes, shares in sorted(means.collect())
    }


def jensen_shannon_distance(
    counts: Column, reference: Sequence[float] | Column
) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between a non-empty histogram and a distribution."""

    def divergence_term(p: Column, q: Column) -> Column:
        return sum(
            F.when(x > 0, x * F.log(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )

    shares = (
        reference if isinstance(reference, Column) else _double_array_literal(reference)
    )
    nats = F.aggregate(
        F.zip_with(_normalize_counts(counts), shares, divergence_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.sqrt(F.greatest(nats / (2 * math.log(2)), F.lit(0.0)))


def _normalize_language_tag(tag: Column, known_tags: list[str]) -> Column:
    """Reduce a tag to its lowercase primary subtag unless it is in ``known_tags``. Blank tags become null."""
    primary = F.lower(F.regexp_extract(tag, r"[^\s_-]+", 0))
    return F.when(tag.isin(known_tags), tag).when(primary != "", primary)


def _reference_distances(
    references: Mapping[str, LanguageReference], word_list_langs: list[str]
) -> dict[str, Column]:
    """Build the char_distance and word_distance columns. ``word_list_langs`` are the languages with common word lists."""
    lang = F.col("lang")
    char_counts = F.col("char_counts")
    word_counts = F.col("word_counts")
    structs = (
        F.struct(
            F.lit(name),
            _double_array_literal(r.char_shares),
            _double_array_literal(r.word_shares),
        )
        for name, r in references.items()
    )
    all_refs = F.array(*structs).cast(
        "array<struct<lang: string, chars: array<double>, words: array<double>>>"
    )
    # A language without a word list has few common words, so its reference would let keyword lists in other languages pass.
    eligible_refs = F.filter(
        all_refs,
        lambda reference: reference.lang.isin(word_list_langs)
        | (reference.lang == lang),
    )
    has_reference = lang.isin(list(references))

    def min_distance(counts: Column, candidates: Column) -> Column:
        distances = F.transform(
            candidates, lambda shares: jensen_shannon_distance(counts, shares)
        )
        return F.when(F.col("n_words") > 0, F.array_min(distances))

    def merge_common_bins(counts: Column) -> Column:
        return F.array(
            _array_sum(F.slice(counts, 1, F.size(counts) - 1)), F.element_at(counts, -1)
        )

    per_word_distance = min_distance(word_counts, eligible_refs.words)
    merged_distance = min_distance(
        merge_common_bins(word_counts),
        F.transform(eligible_refs.words, merge_common_bins),
    )
    return {
        "char_distance": min_distance(
            char_counts,
            F.when(has_reference, eligible_refs.chars).otherwise(all_refs.chars),
        ),
        "word_distance": F.when(has_reference | lang.isNull(), per_word_distance).when(
            lang.isin(word_list_langs), merged_distance
        ),
    }


def _double_array_literal(values: Sequence[float]) -> Column:
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
    )


def _compute_profiles(docs: DataFrame, bins: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its counts, histograms and MinHash."""
    text = F.col("text")
    words = F.col("words")
    non_plain_chars = F.col("marked")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Unicode classes are slow to match, so strip most plain characters with a cheap ASCII pattern first.
    non_plain_expr = F.regexp_replace(
        F.regexp_replace(text, "[a-z ]+", ""), _PLAIN_CHARS_PATTERN, ""
    )
    tokenized = docs.withColumns(
        {"words": split_words(text), "marked": non_plain_expr, "lines": lines}
    )
    tokenized = tokenized.withColumns(
        {
            "windows": _sorted_ngram_hashes(words),
            "word_chars": F.length(F.concat_ws("", words)),
        }
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(non_plain_chars, f"[^{char_class}]+", ""))

    class_counts = [count_chars(char_class) for char_class in _CHAR_CLASS_PATTERNS]
    word_chars = F.col("word_chars")
    n_letters = word_chars - F.length(non_plain_chars)
    n_spaces = F.length(text) - word_chars
    char_counts = [
        n_letters,
        n_spaces,
        *class_counts,
        F.length(non_plain_chars) - sum(class_counts),
    ]
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
    }
    return tokenized.select(
        "doc",
        "lang",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.array(*char_counts).alias("char_counts"),
        _word_histogram(words, bins).alias("word_counts"),
        _minhash(words, F.col("windows")).alias("family"),
    )


def _position_mask(words: Column) -> Column:
    """Return a low-bit mask wide enough to hold any index into ``words``."""
    return (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))
        )
        - 1
    )


def _ngram_at(words: Column, position: Column) -> list[Column]:
    return [F.get(words, position + offset) for offset in range(_NGRAM_SIZE)]


def _sorted_ngram_hashes(words: Column) -> Column:
    """Return sorted n-gram hashes with each position packed into the low bits, which is faster than sorting structs."""

    def pack_hashes(hash_mask: Column) -> Column:
        positions = index_range(F.size(words) - (_NGRAM_SIZE - 1))
        return F.transform(
            positions,
            lambda i: F.xxhash64(*_ngram_at(words, i))
            .bitwiseAND(hash_mask)
            .bitwiseOR(i),
        )

    return F.sort_array(let(F.bitwise_not(_position_mask(words)), pack_hashes))


def _minhash(words: Column, ngram_hashes: Column) -> Column:
    """Return the MinHash of a document's n-grams."""
    return F.xxhash64(
        *_ngram_at(
            words, F.get(ngram_hashes, 0).bitwiseAND(_position_mask(words)).cast("int")
        )
    )


def _count_repeated_words(words: Column, ngram_hashes: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def find_repeated_positions(mask: Column) -> Column:
        def position_at(i: Column) -> Column:
            return ngram_hashes[i].bitwiseAND(mask).cast("int")

        def equals_next(i: Column) -> Column:
            ngram, next_ngram = (
                F.array(*_ngram_at(words, position_at(j))) for j in (i, i + 1)
            )
            return (
                ngram_hashes[i].bitwiseXOR(ngram_hashes[i + 1]).bitwiseOR(mask) == mask
            ) & (ngram == next_ngram)

        match_indices = F.filter(index_range(F.size(ngram_hashes) - 1), equals_next)
        return F.sort_array(
            F.flatten(
                F.transform(
                    match_indices, lambda i: F.array(position_at(i), position_at(i + 1))
                )
            )
        )

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(_NGRAM_SIZE)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return let(let(_position_mask(words), find_repeated_positions), count_covered_words)


def _word_histogram(words: Column, bins: Sequence[str]) -> Column:
    """Count occurrences of each lowercase word in ``bins``, with a final bin for all other words."""
    # Encode each common word as one character, so that counting a bin is a fast search of a short string.
    codes = [chr(ord("0") + i) for i in range(len(bins))]
    word_to_code = F.create_map(
        *(F.lit(item) for pair in zip(bins, codes) for item in pair)
    )
    common_words = F.filter(words, lambda word: word.isin(list(bins)))

    def build_histogram(encoded: Column) -> Column:
        n_bytes = F.octet_length(encoded)
        stripped_lengths = F.transform(
            F.lit(codes), lambda code: F.octet_length(F.replace(encoded, code))
        )
        counts = F.zip_with(
            stripped_lengths,
            F.lit(codes),
            lambda length, code: (n_bytes - length) / F.octet_length(code),
        )
        return F.concat(
            counts.cast("array<int>"), F.array(F.size(words) - F.length(encoded))
        )

    return let(
        F.concat_ws("", F.transform(common_words, lambda word: word_to_code[word])),
        build_histogram,
    )
