"""Detect and redact personal data (PII) using regexes, then a skip-chain CRF for entities they cannot match."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import make_text_udf
from tickloom.llm.entity_examples import generate_synthetic_examples
from tickloom.llm.entity_tagger import (
    EntityTagger,
    Span,
    fit_entity_tagger,
    is_card_number,
)
from tickloom.llm.sampling import bounded_sample

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _Pattern(NamedTuple):
    """A rule for one kind of PII: a cheap prefilter regex (`sign`), the full `expression` and a match validator."""

    kind: str
    sign: str
    expression: re.Pattern
    is_valid: Callable[[str], bool]


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# The first two regexes also consume incomplete matches, which the validator then rejects. Otherwise, matching would
# restart at each character and take quadratic time on long runs.
_PATTERNS = (
    _Pattern(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+)?"),
        lambda m: "@" in m,
    ),
    _Pattern(
        "ip",
        r"\.[0-9]+\.[0-9]",
        re.compile(r"[0-9]++((\.[0-9]++){3})?"),
        _is_ipv4_address,
    ),
    _Pattern(
        "card",
        r"[0-9]([ -]?[0-9]){12}",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        is_card_number,
    ),
    _Pattern("phone", r"\+[0-9]", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in _PATTERNS)


def with_personal_data(docs: DataFrame, tagger: EntityTagger) -> DataFrame:
    """Add `personal_data`: the PII spans (`kind`, `start`, `end`; code points, end exclusive) in the full `text`.

    Spans are ordered by kind (`PATTERN_KINDS`, then the tagger's kinds), then by start. Regex spans of different kinds
    may overlap; a tagger span is dropped if regex spans fully cover it.

    Null and empty texts have no spans. Results depend only on `text`, so duplicates get the same spans and ids may be
    null. Empty input gives empty output. Other columns are preserved; an existing `personal_data` is overwritten.
    """
    spans_udf = make_text_udf(
        lambda texts: pa.array(find_spans(texts, tagger), _SPANS_TYPE),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("personal_data", spans_udf("text"))


def redact(docs: DataFrame, tagger: EntityTagger) -> DataFrame:
    """Replace each `with_personal_data` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Null texts, all rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        row_spans = find_spans(texts, tagger)
        redacted = [
            "".join(_iter_redacted_segments(text.as_py(), spans)) if spans else None
            for text, spans in zip(texts, row_spans)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(make_text_udf(redact_batch, "string")("text"), "text")
    )


def fit_corpus_tagger(
    docs: DataFrame, n_examples: int = 1_000, max_bytes: int = 4_000
) -> EntityTagger:
    """Fit a tagger for an unlabelled corpus on `n_examples` texts with synthetic entity mentions.

    Background text comes from a sample of at most `n_examples` documents, of up to `max_bytes` each.
    If you have labelled texts, use `fit_entity_tagger`.
    """
    sample = bounded_sample(
        docs.select("text"), n_examples, F.octet_length("text").between(1, max_bytes)
    )
    background_texts = [
        text for (text,) in sample.select(F.make_valid_utf8("text")).collect()
    ]
    return fit_entity_tagger(generate_synthetic_examples(background_texts, n_examples))


def find_spans(texts: pa.Array, tagger: EntityTagger) -> list[list[Span]]:
    """Return the PII spans for each text, as described in `with_personal_data`."""
    row_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, prefilter, regex, is_valid in _PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            row_spans[row] += [
                (kind, *m.span())
                for m in regex.finditer(texts[row].as_py())
                if is_valid(m[0])
            ]
    for spans, tagger_spans in zip(row_spans, tagger.spans(texts)):
        if tagger_spans:
            covered_offsets = {
                offset for _, start, end in spans for offset in range(start, end)
            }
            spans += sorted(
                span
                for span in tagger_spans
                if not covered_offsets.issuperset(range(*span[1:]))
            )
    return row_spans


def _iter_redacted_segments(text: str, spans: list[Span]) -> Iterator[str]:
    offset = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= offset:
            yield f"{text[offset:start]}[{kind.upper()}]"
        offset = max(offset, end)
    yield text[offset:]
