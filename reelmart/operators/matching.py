"""Bulk wildcard text search, implemented as an equi-join on n-grams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import split_on_wildcards, search_regex_sql
from reelmart.operators.lookups import skew_aware_join
from reelmart.operators.ranking import first_per_key
from reelmart.sources.scratch import materialize_and_measure

NGRAM_LENGTH = 4
MAX_BROADCAST_BYTES = 32 * 2**20
# Conservative estimate of the per-row broadcast overhead, excluding string data.
_ESTIMATED_ROW_BYTES = 200
_OFFSETS_PER_CHUNK = 128


def search_join(
    patterns: DataFrame,
    pattern_col: str,
    df: DataFrame,
    key: str,
    text_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each row of ``patterns`` to the rows of ``df`` whose ``text_col`` matches its ``pattern_col``.

    Both ``pattern_col`` and ``key`` must be unique and non-null. Each pattern is indexed by one n-gram that
    every match must contain, choosing the rarest in ``df``, and is evaluated only against rows containing
    that n-gram. A wildcard-only pattern is indexed by the empty n-gram, which every string contains.
    """
    lowercased_df = df.filter(F.isnotnull(text_col)).withColumn(
        "_folded", F.lower(text_col)
    )
    size_expr = F.sum(
        F.octet_length(F.concat_ws("", pattern_col, "_plain", "_regex"))
        + _ESTIMATED_ROW_BYTES
    )
    index_df, (lengths, index_bytes) = materialize_and_measure(
        _index_searches(patterns, pattern_col, lowercased_df),
        F.struct(F.collect_set(F.char_length("_fragment")), size_expr),
    )
    ngrams = _explode_ngrams(lowercased_df, "_folded", lengths or [0])
    # Most patterns contain no wildcards, and a substring test is far cheaper than a regular expression.
    is_match = "IF(_plain IS NULL, _folded RLIKE _regex, contains(_folded, _plain))"
    # Choose the join strategy explicitly: Spark's size estimates ignore explode, so it might broadcast the n-grams.
    if (index_bytes or 0) <= max_broadcast_bytes:
        is_first_occurrence = (
            "char_length(_fragment) = _length AND instr(_folded, _fragment) = _start"
        )
        matches = ngrams.join(F.broadcast(index_df), "_fragment").filter(
            f"IF({is_first_occurrence}, {is_match}, false)"
        )
    else:
        candidates = (
            ngrams.select(key, "_fragment")
            .distinct()
            .join(index_df.hint("merge"), "_fragment")
        )
        matches = candidates.join(lowercased_df, key).filter(is_match)
    return matches.select(*patterns.columns, *df.columns)


def _index_searches(
    patterns: DataFrame, pattern_col: str, lowercased_df: DataFrame
) -> DataFrame:
    frequencies = (
        _explode_ngrams(lowercased_df, "_folded", [NGRAM_LENGTH])
        .groupBy("_fragment")
        .count()
    )
    literal_segments = patterns.withColumn(
        "_run", F.explode(F.array_append(split_on_wildcards(pattern_col), ""))
    )
    candidates = skew_aware_join(
        _explode_ngrams(literal_segments, "_run", [NGRAM_LENGTH]),
        frequencies,
        ["_fragment"],
    )
    longest_then_rarest = [
        F.char_length("_fragment").desc(),
        F.asc_nulls_first("count"),
        "_fragment",
    ]
    return first_per_key(candidates, [pattern_col], longest_then_rarest).select(
        *patterns.columns,
        "_fragment",
        F.when(~F.col(pattern_col).rlike(r"[%_\\]"), F.lower(pattern_col)).alias(
            "_plain"
        ),
        F.expr(search_regex_sql(pattern_col)).alias("_regex"),
    )


def _explode_ngrams(df: DataFrame, text_col: str, lengths: Sequence[int]) -> DataFrame:
    """Return one row per n-gram (``_fragment``) of each length, with its ``_start``. Shorter strings are kept whole.

    ``substring`` scans from the start of the string, so long strings are first split into overlapping chunks.
    """
    return (
        df.withColumn("_length", F.explode(F.lit(list(lengths))))
        .selectExpr("*", f"greatest(char_length({text_col}) - _length + 1, 1) AS _last")
        .selectExpr("*", f"explode(sequence(1, _last, {_OFFSETS_PER_CHUNK})) AS _from")
        .selectExpr(
            "*",
            f"substring({text_col}, _from, {_OFFSETS_PER_CHUNK} + _length) AS _piece",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_OFFSETS_PER_CHUNK - 1}, _last))) AS _start",
        )
        .filter("_length > 0 OR _start = 1")
        .selectExpr("*", "substring(_piece, _start - _from + 1, _length) AS _fragment")
    )
