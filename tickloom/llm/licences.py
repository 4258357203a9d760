"""Licence detection using a positional inverted index of rare terms.

The first pass computes the document frequency of each template term. The index stores each template's highest-IDF
terms with their positions. In the second pass, each occurrence of an indexed term votes for its template's start
position. Where votes agree, the template is aligned with the text and its key phrases are checked.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    ALPHANUMERIC,
    TokenizedTexts,
    struct_array,
    make_text_udf,
    with_struct_fields,
)
from tickloom.llm.licence_templates import TEMPLATES, Template

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_base": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_TYPE = """n_words long,
    licences array<struct<label: string, is_base: boolean, start: long, end: long, score: double>>"""
# Maximum number of words inserted or deleted between two rare terms of a notice.
_MAX_DRIFT = 4


def with_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.75
) -> DataFrame:
    """Add `n_words` and `licences`, which lists all matches of `templates` in the full `text`, ordered by position.

    A match has the template's `label` and `is_base`, the word positions `start` and `end` (exclusive), and a `score`:
    the IDF-weighted fraction of the template matched in order. Matching ignores ASCII case and punctuation.

    Null and empty texts have no words and no matches. Duplicate rows are each scanned and counted towards the IDF.
    Only `text` is read. Existing `n_words` and `licences` columns are replaced and all others are preserved.
    Empty input returns an empty DataFrame.
    """
    vocabulary = _words(pa.array([template.text for template in templates])).vocabulary
    index = _TemplateIndex(
        templates, vocabulary, inverse_document_frequencies(docs, vocabulary), min_score
    )
    return with_struct_fields(docs, make_text_udf(index.scan, _SCAN_TYPE)("text"))


def inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term in `vocabulary` over all documents."""
    vocab_size = len(vocabulary)

    def get_distinct_terms(texts: pa.Array) -> pa.Array:
        """Return each text's distinct term ids, plus a sentinel id added to every text to count the documents."""
        words = _words(texts)
        has_term = np.zeros((len(texts), vocab_size + 1), bool)
        has_term[words.text, _lookup_term_ids(words, vocabulary)] = has_term[
            :, vocab_size
        ] = True
        offsets = np.concatenate([[0], np.cumsum(has_term.sum(axis=1))])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.nonzero(has_term)[1].astype(np.int32)
        )

    doc_freqs = np.zeros(vocab_size + 1)
    terms = docs.select(
        F.explode_outer(make_text_udf(get_distinct_terms, "array<int>")("text")).alias(
            "term"
        )
    )
    for term, count in terms.groupBy("term").count().collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[vocab_size]) / (1 + doc_freqs[:vocab_size]))


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)


def _lookup_term_ids(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its index in `vocabulary`. Out-of-vocabulary words map to `len(vocabulary)`."""
    return (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()[words.ids]
    )


class _TemplateIndex:
    """Inverted index from each rare term to its (template id, position) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ):
        def encode(text: str) -> list[int]:
            return _lookup_term_ids(_words(pa.array([text])), vocabulary).tolist()

        self.templates = templates
        self.vocabulary = vocabulary
        self.idf = idf
        self.min_score = min_score
        self.terms = [encode(template.text) for template in templates]
        self.key_phrases = [
            [encode(phrase) for phrase in template.key_phrases]
            for template in templates
        ]
        for template, terms, phrases in zip(templates, self.terms, self.key_phrases):
            if not terms or not all(
                _contains_phrase(terms, phrase) for phrase in phrases
            ):
                raise ValueError(
                    f"the template for {template.label} must have words and hold its key phrases"
                )
        self.postings = defaultdict(list)
        for template_id, terms in enumerate(self.terms):
            for position in self._rare_positions(template_id):
                self.postings[terms[position]].append((template_id, position))

    def _rare_positions(self, template_id: int) -> np.ndarray:
        """Return the positions of a template's rarest terms, enough that any match reaching `min_score` has two."""
        weights = self.idf[self.terms[template_id]]
        idf_order = np.argsort(-weights, kind="stable")
        max_missing_weight = (
            (1 - self.min_score) * weights.sum() if self.key_phrases[template_id] else 0
        )
        return idf_order[
            : np.searchsorted(
                np.cumsum(weights[idf_order[1:]]), max_missing_weight, "right"
            )
            + 2
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        terms = _lookup_term_ids(words, self.vocabulary)
        matches_by_row = [set() for _ in range(len(texts))]
        for template_id, row, start in self._agreed_starts(words, terms):
            if match := self._verified(
                template_id, terms[words.bounds[row] : words.bounds[row + 1]], start
            ):
                matches_by_row[row].add(match)
        sorted_matches = [
            sorted(matches, key=lambda match: (match[2], match))
            for matches in matches_by_row
        ]
        return struct_array(
            n_words=words.counts,
            licences=pa.array(sorted_matches, pa.list_(_MATCH_TYPE)),
        )

    def _agreed_starts(
        self, words: TokenizedTexts, terms: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template id, row, start) where two postings agree: exactly for names, approximately for notices."""
        is_rare = np.isin(np.arange(len(self.vocabulary) + 1), list(self.postings))
        hits = np.flatnonzero(is_rare[terms])
        votes = defaultdict(list)
        for term in np.unique(terms[hits]):
            idx = hits[terms[hits] == term]
            for template_id, position in self.postings[term]:
                votes[template_id].append(
                    np.stack(
                        [
                            words.text[idx],
                            idx - words.bounds[words.text[idx]] - position,
                        ]
                    )
                )
        for template_id, vote_arrays in votes.items():
            template_votes = np.hstack(vote_arrays)
            rows, starts = template_votes[:, np.lexsort(template_votes[::-1])]
            agrees = (np.diff(rows) == 0) & (
                np.diff(starts) <= (_MAX_DRIFT if self.key_phrases[template_id] else 0)
            )
            is_candidate = np.append(agrees, False) | (
                len(self.terms[template_id]) == 1
            )
            yield from (
                (template_id, *loc)
                for loc in set(
                    zip(rows[is_candidate].tolist(), starts[is_candidate].tolist())
                )
            )

    def _verified(
        self, template_id: int, doc_terms: np.ndarray, start: int
    ) -> tuple | None:
        template = self.templates[template_id]
        pattern = self.terms[template_id]
        key_phrases = self.key_phrases[template_id]
        if start >= 0 and doc_terms[start : start + len(pattern)].tolist() == pattern:
            return template.label, template.is_base, start, start + len(pattern), 1.0
        offset = max(start - _MAX_DRIFT, 0)
        window = doc_terms[offset : start + len(pattern) + 2 * _MAX_DRIFT].tolist()
        if not key_phrases or not all(
            _contains_phrase(window, phrase) for phrase in key_phrases
        ):
            return None
        *blocks, _ = SequenceMatcher(
            None, pattern, window, autojunk=False
        ).get_matching_blocks()
        weights = self.idf[pattern]
        score = min(
            float(
                sum(weights[block.a : block.a + block.size].sum() for block in blocks)
                / weights.sum()
            ),
            1.0,
        )
        if score < self.min_score:
            return None
        return (
            template.label,
            template.is_base,
            offset + blocks[0].b,
            offset + blocks[-1].b + blocks[-1].size,
            score,
        )


def _contains_phrase(terms: list[int], phrase: list[int]) -> bool:
    return any(terms[i : i + len(phrase)] == phrase for i in range(len(terms)))
