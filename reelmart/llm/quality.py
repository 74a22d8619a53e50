"""Quality filtering of documents whose metrics under public tokenizers are outliers for their language or script.

Encoded blobs, mojibake and fragmented words produce many short tokens or byte fallbacks, while repetitive text
produces few distinct tokens. Typical values vary by language, so the accepted ranges (bands) are derived from the
corpus, using exact histograms over all distinct texts. The number of bins is fixed regardless of document count.

Texts are read once and never shuffled. Only a hash and a row of metrics are materialized per document.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    percentile,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from reelmart.llm.corpus import encode_utf8
from reelmart.llm.text_measures import COUNT_FIELDS, Vocabulary, measure
from reelmart.operators.skew import skew_join
from reelmart.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Minimum token count for a text's metrics to be considered stable. Shorter texts get wider bands because their metrics
# are noisier, and their entropy is normalised by the maximum possible for their token count.
MIN_STABLE_TOKENS = 256

_BINS_PER_UNIT = 200
_MAX_BINNED_VALUE = 20


class DefaultBands(NamedTuple):
    """Fixed band thresholds for a script. The defaults suit scripts that may be tokenized byte by byte."""

    min_chars_per_token: float = 0.2
    max_chars_per_token: float = 8.0
    max_fallback_share: float = 1.0
    min_relative_entropy: float = 0.3


# These must cover every language that uses the script, so they are wider than corpus-derived bands.
DEFAULT_BANDS = {
    "Latin": DefaultBands(
        min_chars_per_token=1.45, max_fallback_share=0.6, min_relative_entropy=0.5
    ),
    **dict.fromkeys(
        ("Cyrillic", "Greek", "Arabic", "Hebrew"),
        DefaultBands(
            min_chars_per_token=0.6, max_fallback_share=0.75, min_relative_entropy=0.45
        ),
    ),
    **dict.fromkeys(
        ("Han", "Hangul"),
        DefaultBands(min_chars_per_token=0.3, min_relative_entropy=0.5),
    ),
}


@dataclass(frozen=True)
class BandRule:
    """Allowed deviation from the median: the larger of ``spreads`` interquartile ranges and the metric's margin.

    If fewer than ``min_documents`` distinct texts in a language pass the base rules, each document falls back to the
    bands for its script. If the script also has too few, its ``DEFAULT_BANDS`` apply.
    """

    spreads: float = 3.5
    min_documents: int = 50
    chars_per_token_margin: float = 0.25
    fallback_share_margin: float = 0.1
    relative_entropy_margin: float = 0.125


def evaluate_quality(
    docs: DataFrame, vocabularies: Mapping[str, Vocabulary], rule: BandRule = BandRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``measure`` results, ``base_failed``, ``kept`` and rejection ``reasons``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words or more than ``MAX_REPEATED_PERCENT`` of
    them are repeated, so null and empty texts fail. Other texts are kept unless a metric falls outside its band
    (bounds are inclusive). ``judged_as`` is the language or script whose bands were applied, e.g. "default Latin"
    for the fixed bands.

    Rows with a null ``lang`` are evaluated by script, and ``doc_id`` may be null. Duplicate texts each get an output
    row but count once per ``lang`` when computing bands, so duplicates cannot bias the distribution. Empty input
    returns no rows. Columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    measured = docs.select(
        "doc_id",
        col("lang").cast("string"),
        xxhash64(encode_utf8("text")).alias("text_hash"),
        measure("text", vocabularies).alias("measured"),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    materialized = materialize(
        measured.select("doc_id", "lang", "text_hash", "measured.*")
    )
    doc_stats = materialized.withColumn("base_failed", base_failed)
    metrics = _build_band_metrics(list(vocabularies), rule)
    bands = materialize(_bands(doc_stats.where(~col("base_failed")), metrics, rule))

    for join_key in ("lang", "script"):
        group_bands = bands.where(col("kind") == join_key)
        band_lookup = group_bands.select(
            col("name").alias(join_key), struct("*").alias(f"{join_key}_bands")
        )
        doc_stats = skew_join(doc_stats, band_lookup, join_key, "left")
    effective_bands = coalesce("lang_bands", "script_bands")

    def get_rejection_reason(metric: Column, band: Column) -> Column:
        deviation = (metric["value"] - band["median"]) * metric["certainty"]
        too_low = metric["bounded_below"] & (deviation < -band["reach"])
        too_high = metric["bounded_above"] & (deviation > band["reach"])
        return concat(
            metric["measure"], when(too_low, " too low").when(too_high, " too high")
        )

    corpus_reasons = zip_with(metrics, effective_bands["bands"], get_rejection_reason)
    reasons = array_compact(
        coalesce(corpus_reasons, _default_rejection_reasons(list(vocabularies)))
    )
    return doc_stats.withColumn("reasons", reasons).select(
        "doc_id",
        *COUNT_FIELDS,
        "base_failed",
        (~col("base_failed") & (size("reasons") == 0)).alias("kept"),
        coalesce(effective_bands["name"], concat(lit("default "), "script")).alias(
            "judged_as"
        ),
        "reasons",
        "fertility",
    )


def _build_band_metrics(vocab_names: list[str], rule: BandRule) -> Column:
    """Build an array of per-metric structs: ``measure``, ``value``, ``margin``, bound flags and ``certainty``."""
    fields = (
        "measure",
        "value",
        "margin",
        "bounded_below",
        "bounded_above",
        "certainty",
    )
    metrics = []
    for name in vocab_names:
        fertility = col("fertility")[name]
        for spec in (
            (
                f"{name} chars_per_token",
                fertility["chars_per_token"],
                rule.chars_per_token_margin,
                True,
                True,
            ),
            (
                f"{name} fallback_share",
                fertility["fallback_share"],
                rule.fallback_share_margin,
                False,
                True,
            ),
            (
                f"{name} entropy",
                _relative_entropy(fertility),
                rule.relative_entropy_margin,
                True,
                False,
            ),
        ):
            field_values = zip(
                fields, (*spec, sqrt(_clamp_token_count(fertility) / MIN_STABLE_TOKENS))
            )
            metrics.append(
                struct(*(lit(value).alias(field) for field, value in field_values))
            )
    return array(*metrics)


def _clamp_token_count(fertility: Column) -> Column:
    return least(greatest(fertility["n_tokens"], lit(2)), lit(MIN_STABLE_TOKENS))


def _relative_entropy(fertility: Column) -> Column:
    return fertility["entropy"] / log2(_clamp_token_count(fertility))


def _default_rejection_reasons(vocab_names: list[str]) -> Column:
    """Return an array with a rejection reason or null for each default threshold of the row's script.

    A metric must be out of range under every vocabulary, since any single one may not cover the language.
    """
    thresholds = lit(list(DefaultBands()))
    for script, script_bands in DEFAULT_BANDS.items():
        thresholds = when(col("script") == script, lit(list(script_bands))).otherwise(
            thresholds
        )
    bounds = {
        field: thresholds[index] for index, field in enumerate(DefaultBands._fields)
    }
    rejection_checks = {
        "chars_per_token too low": lambda fertility: fertility["chars_per_token"]
        < bounds["min_chars_per_token"],
        "chars_per_token too high": lambda fertility: fertility["chars_per_token"]
        > bounds["max_chars_per_token"],
        "fallback_share too high": lambda fertility: fertility["fallback_share"]
        > bounds["max_fallback_share"],
        "entropy too low": lambda fertility: _relative_entropy(fertility)
        < bounds["min_relative_entropy"],
    }
    fertilities = array(*(col("fertility")[name] for name in vocab_names))
    return array(
        *(
            when(forall(fertilities, check), reason)
            for reason, check in rejection_checks.items()
        )
    )


def _bands(doc_stats: DataFrame, metrics: Column, rule: BandRule) -> DataFrame:
    """Compute an array of each metric's ``median`` and allowed deviation (``reach``) per ``kind`` and ``name``."""
    binned = (
        F.round(least(col("judged.value"), lit(_MAX_BINNED_VALUE)) * _BINS_PER_UNIT)
        / _BINS_PER_UNIT
    )
    deduplicated = doc_stats.select(
        "lang", "text_hash", "script", "fertility"
    ).distinct()
    exploded = deduplicated.select(
        "lang", "script", posexplode(metrics).alias("position", "judged")
    )
    histograms = exploded.groupBy(
        "lang", "script", "position", "judged.margin", binned.alias("value")
    ).count()
    groups = explode(create_map(lit("lang"), "lang", lit("script"), "script")).alias(
        "kind", "name"
    )
    quartiles = percentile("value", [0.25, 0.5, 0.75], col("count")).alias("quartiles")
    by_group = histograms.select("*", groups).groupBy(
        "kind", "name", "position", "margin"
    )
    group_stats = by_group.agg(quartiles, F.sum("count").alias("n_documents"))
    eligible_groups = group_stats.where(col("n_documents") >= rule.min_documents)

    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    max_deviation = greatest(rule.spreads * (q3 - q1), "margin")
    band = struct("position", median.alias("median"), max_deviation.alias("reach"))
    return eligible_groups.groupBy("kind", "name").agg(
        sort_array(collect_list(band)).alias("bands")
    )
