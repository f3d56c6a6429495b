"""Detect licence notices using ordered signature rules.

A keyword prefilter (one set lookup per word) selects which rules to evaluate, so the number of rules has
little effect on cost. Documents are scanned within their existing partitions, with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import Columns, annotate, as_bytes
from reelmart.llm.license_rules import BASE_PHRASES, RULES, RuleKind, Rule

_DETECTIONS_SCHEMA = (
    "array<struct<start: long, end: long, label: string, priority: int>>"
)
# Keep alphanumeric and non-ASCII bytes, map all others to spaces, and lower-case A to Z.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_BASE_RULES = tuple(
    Rule(RuleKind.NAME, label, phrase.split()[0], phrase)
    for phrase, label in BASE_PHRASES.items()
)


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    label: str
    priority: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Annotate each document with the licences detected in its text and their word offsets.

    - ``n_words``: number of runs of ASCII letters, digits and non-ASCII characters. Word offsets are zero-based.
    - ``base_detections``: all base phrase matches, summarised by ``n_base``, ``base_labels``, and
      ``first_word`` and ``last_word`` (the minimum and maximum start offsets).
    - ``detections``: the matches of ``rules`` retained by ``resolve_overlaps``.
    - ``labels``: the distinct labels from both detection columns, sorted and comma-separated.
    - ``score``: the highest confidence.

    Texts with no match, including null and empty texts, get empty labels, null offsets and a score of 0.
    """
    base_rules = _RuleSet(_BASE_RULES)
    signature_rules = _RuleSet(rules)
    keywords = frozenset(base_rules.keywords | signature_rules.keywords)

    def scan_batch(texts: pa.Array) -> Columns:
        columns = {"n_words": [], "base_detections": [], "detections": []}
        for text in as_bytes(texts):
            words = text.translate(_NORMALISATION_TABLE).split()
            keyword_hits = keywords.intersection(words)
            padded_text = b" ".join([b"", *words, b""]) if keyword_hits else b""
            columns["n_words"].append(len(words))
            columns["base_detections"].append(
                sorted(base_rules.matches(padded_text, keyword_hits))
            )
            columns["detections"].append(
                resolve_overlaps(
                    list(signature_rules.matches(padded_text, keyword_hits))
                )
            )
        return columns

    scanned = annotate(
        docs,
        scan_batch,
        f"n_words long, base_detections {_DETECTIONS_SCHEMA}, detections {_DETECTIONS_SCHEMA}",
    )
    all_detections = F.concat("base_detections", "detections")
    return scanned.withColumns(
        {
            "n_base": F.size("base_detections").cast("long"),
            "first_word": F.array_min("base_detections.start"),
            "last_word": F.array_max("base_detections.start"),
            "base_labels": _concat_labels(F.col("base_detections")),
            "labels": _concat_labels(all_detections),
            "score": F.coalesce(F.array_max(all_detections["priority"]), F.lit(0))
            / 100,
        }
    )


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Return non-overlapping detections in text order.

    Nested matches are dropped because the longer match is more specific, e.g. "CC BY" within "CC BY-NC".
    Identical or partially overlapping spans are resolved by highest priority, then longest, then first.
    """
    outermost, max_end = [], 0
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, -d.priority)):
        if detection.end > max_end:
            outermost.append(detection)
            max_end = detection.end
    selected, covered_offsets = [], set()
    for detection in sorted(outermost, key=lambda d: (-d.priority, d.start - d.end)):
        if covered_offsets.isdisjoint(span := range(detection.start, detection.end)):
            selected.append(detection)
            covered_offsets.update(span)
    return sorted(selected)


def _concat_labels(detections: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")


class _RuleSet:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = [
            (rule, re.compile(f" (?:{rule.pattern})(?= )".encode())) for rule in rules
        ]
        self._behind = defaultdict(list)
        for index, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._behind[keyword].append(index)
        self.keywords = set(self._behind)

    def matches(self, text: bytes, keywords: frozenset[bytes]) -> Iterator[Detection]:
        """Yield matches for the rules triggered by ``keywords``, in rule order.

        ``text`` must have a single space on either side of each word.
        """
        for index in sorted(
            {
                index
                for keyword in keywords & self.keywords
                for index in self._behind[keyword]
            }
        ):
            rule, pattern = self._rules[index]
            word_offset = byte_offset = 0
            for match in pattern.finditer(text):
                word_offset = word_offset + text.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield Detection(
                    word_offset,
                    word_offset + match[0].count(b" "),
                    rule.label,
                    rule.kind.value,
                )
