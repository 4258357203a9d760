"""Skip-chain conditional random field (CRF) tagger for names, secrets and numbers that regexes cannot match.

The CRF's variables are tokens with an uppercase letter or digit, assigned values, and their repeats. Other lowercase
words serve only as context. Skip edges link each token to a case-insensitive match that closely follows a cue word in
the same text, so a name introduced once is recognized wherever it recurs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import UTF8_START_BYTE, TokenizedTexts, byte_class
from tickloom.llm.skip_chain import SkipChainField, TokenGraph, fit_field

Span = tuple[str, int, int]
Example = tuple[str, list[Span]]

_TOKEN_BYTES = byte_class(string.ascii_letters + string.digits + "_", beyond_ascii=True)
_CASES = 5
_LOWER, _CAPITALISED, _UPPER, _DIGITS, _MIXED = range(_CASES)
_LENGTH_BOUNDARIES = (2, 3, 4, 5, 6, 9, 13, 20)
# A token's shape encodes its case and length bucket. Access keys and card numbers have dedicated shapes.
_KEY_SHAPE = _CASES * (len(_LENGTH_BOUNDARIES) + 1)
_CARD_SHAPE = _KEY_SHAPE + 1
# Token separator classes, from weakest to strongest. Unlisted characters fall into the second-to-last class.
_SEPARATOR_CLASSES = (" \t", "-/'", '"`', ",;", ".!?", "+()", ":=", "", "\n\r")
_ASSIGNMENT = _SEPARATOR_CLASSES.index(":=")
_LINE_END = _SEPARATOR_CLASSES.index("\n\r")
_IS_JOINING_SEPARATOR = np.array(
    [chars[:1] in (" ", "-", "+") for chars in _SEPARATOR_CLASSES]
)
_SEPARATOR_CLASS_BY_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_SEPARATOR_CLASSES) if chr(byte) in chars),
            _SEPARATOR_CLASSES.index(""),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_CUE_WINDOW = 3

# English, German, French and Spanish cue words that may precede a name, secret, account number or phone number.
CUES = tuple(
    """name dear mr mrs ms dr prof regards sincerely patient author herr frau monsieur madame appelle llamo señor señora
    token access_token api_key secret client_secret bearer password passwort ssn passport iban account konto
    call phone tel fax mobile telefon téléphone teléfono""".split()
)

# Publicly documented access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "sk_live_",
    "hf_",
)


def is_card_number(text: str) -> bool:
    """Return whether `text` contains 13 to 19 digits that pass the Luhn check."""
    digits = [
        int(character) for character in reversed(text) if character in string.digits
    ]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


@dataclass(frozen=True)
class EntityTagger:
    """A trained CRF and the `cues` used in its features. Labels from 1 upward correspond to `kinds`."""

    kinds: tuple[str, ...]
    cues: tuple[str, ...]
    field: SkipChainField

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's entities as (kind, start, end) in code points, merging adjacent same-label tokens."""
        tokens = _Tokens(texts)
        candidates, graph = tokens.graph(self.cues)
        labels = self.field.marginals(graph).argmax(axis=0)
        candidates = candidates[labels > 0]
        labels = labels[labels > 0]
        is_start = np.ones(len(candidates), bool)
        is_start[1:] = (
            (np.diff(candidates) > 1)
            | (np.diff(labels) != 0)
            | ~_IS_JOINING_SEPARATOR[tokens.before[candidates[1:]]]
        )

        spans_by_text = [[] for _ in range(len(texts))]
        locations = tokens.places(
            candidates[is_start], candidates[np.roll(is_start, -1)]
        )
        for label, text_idx, start, end in zip(
            labels[is_start], *(array.tolist() for array in locations)
        ):
            spans_by_text[text_idx].append((self.kinds[label - 1], start, end))
        return spans_by_text


def fit_entity_tagger(
    examples: Sequence[Example], cues: tuple[str, ...] = CUES
) -> EntityTagger:
    """Train a tagger on texts fully labeled with (kind, start, end) spans in code points. `cues` must be lowercase."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    tokens = _Tokens(pa.array([text for text, _ in examples]))
    words = tokens.words
    labels = np.zeros(len(tokens.words), np.int64)
    _, starts, ends = tokens.places(*[np.arange(len(words))] * 2)
    for lo, hi, (_, spans) in zip(words.bounds, words.bounds[1:], examples):
        for kind, start, end in spans:
            labels[lo:hi][(starts[lo:hi] < end) & (ends[lo:hi] > start)] = (
                kinds.index(kind) + 1
            )

    candidates, graph = tokens.graph(cues)
    n_features = len(graph.features) * _feature_width(cues)
    return EntityTagger(
        kinds, cues, fit_field(graph, labels[candidates], len(kinds) + 1, n_features)
    )


def _feature_width(cues: Sequence[str]) -> int:
    """Return an upper bound on the cardinality of any single feature."""
    return max((_CASES + 1) * _CASES * len(_SEPARATOR_CLASSES), 2 * (len(cues) + 1))


class _Tokens:
    """Tokens of a chunk of texts, with their `shape`, case-insensitive `keys` and separator classes `before` and `after`."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts, _TOKEN_BYTES)
        lowercased = pc.utf8_lower(words.vocabulary)
        encoded = lowercased.dictionary_encode()
        self.folded = encoded.dictionary
        self.keys = encoded.indices.to_numpy()[words.ids]

        has_upper = pc.not_equal(lowercased, words.vocabulary).to_numpy(
            zero_copy_only=False
        )
        all_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        all_digits = pc.ascii_is_decimal(words.vocabulary).to_numpy(
            zero_copy_only=False
        )
        digit_offsets = np.flatnonzero(words.look_up(byte_class(string.digits)))
        has_digit = np.zeros(len(lowercased), bool)
        has_digit[words.ids[np.searchsorted(words.ends, digit_offsets, "right")]] = True
        case = np.select(
            [all_digits, has_digit, all_upper, has_upper],
            [_DIGITS, _MIXED, _UPPER, _CAPITALISED],
        )
        length = pc.utf8_length(words.vocabulary).to_numpy()
        shape = case * (len(_LENGTH_BOUNDARIES) + 1) + np.digitize(
            length, _LENGTH_BOUNDARIES
        )
        for word_id in np.flatnonzero(
            (length >= 13) & (case >= _UPPER) | (length >= 20)
        ):
            word = words.vocabulary[word_id].as_py()
            if len(word) >= 20 and word.startswith(KEY_PREFIXES):
                shape[word_id] = _KEY_SHAPE
            elif all_digits[word_id] and is_card_number(word):
                shape[word_id] = _CARD_SHAPE
        self.case = case.astype(np.int16)[words.ids]
        self.shape = shape.astype(np.int16)[words.ids]

        # Texts are newline-terminated, so the separator after a text's last token also precedes the next text's first.
        separator_classes = words.look_up(
            np.where(_TOKEN_BYTES, 0, _SEPARATOR_CLASS_BY_BYTE).astype(np.uint8)
        )
        separator_offsets = np.flatnonzero(separator_classes)
        gap_classes = np.zeros(len(words) + 1, np.uint8)
        np.maximum.at(
            gap_classes,
            np.searchsorted(words.starts, separator_offsets),
            separator_classes[separator_offsets],
        )
        gap_classes[0] = _LINE_END
        self.before = gap_classes[:-1]
        self.after = gap_classes[1:]

    def graph(self, cues: Sequence[str]) -> tuple[np.ndarray, TokenGraph]:
        """Return the indices of candidate entity tokens and the CRF graph over them."""
        words = self.words
        cue_ids = (
            pc.index_in(self.folded, pa.array(cues, pa.large_string()))
            .fill_null(-1)
            .to_numpy()
            + 1
        )[self.keys]
        lagged_cues = list(
            accumulate(
                range(_CUE_WINDOW), lambda acc, _: self._one_on(acc), initial=cue_ids
            )
        )[1:]
        is_candidate = (self.case != _LOWER) | (self.before == _ASSIGNMENT)
        anchors, repeats = self._skip_edges(
            is_candidate & (cue_ids == 0) & np.any(lagged_cues, axis=0)
        )
        is_exact_match = words.ids[anchors] == words.ids[repeats]
        is_candidate[repeats[is_exact_match]] = True

        candidates = np.flatnonzero(is_candidate)
        case = self.case[candidates]
        before = self.before[candidates]
        after = self.after[candidates]
        has_digit = case >= _DIGITS
        features = [
            self.shape[candidates],
            case * len(_SEPARATOR_CLASSES) + before,
            case * len(_SEPARATOR_CLASSES) + after,
            (words.ahead(self.case + 1, -1)[candidates] * _CASES + case)
            * len(_SEPARATOR_CLASSES)
            + before,
            (words.ahead(self.case + 1, 1)[candidates] * _CASES + case)
            * len(_SEPARATOR_CLASSES)
            + after,
            cue_ids[candidates],
            *(2 * lagged[candidates] + has_digit for lagged in lagged_cues),
            2 * lagged_cues[0][candidates] + (before == _ASSIGNMENT),
            2 * self.shape[candidates] + (lagged_cues[0][candidates] > 0),
            sum(
                (lagged[candidates] > 0) << step
                for step, lagged in enumerate(lagged_cues)
            )
            * _CASES
            + case,
        ]
        features = (
            np.stack(features)
            + _feature_width(cues) * np.arange(len(features))[:, None]
        )

        chain_starts = np.flatnonzero(
            (np.diff(candidates) == 1) & _IS_JOINING_SEPARATOR[before[1:]]
        )
        chain_edges = np.stack([chain_starts, chain_starts + 1])
        is_same_case = case[chain_starts] == case[chain_starts + 1]
        skip_edges = np.searchsorted(candidates, [anchors, repeats])
        edges = [chain_edges[:, is_same_case], chain_edges[:, ~is_same_case]]
        edges += [
            skip_edges[:, is_exact_match],
            skip_edges[:, is_candidate[repeats] & ~is_exact_match],
        ]
        return candidates, TokenGraph(features, edges)

    def _one_on(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one token within each line, padding with zero."""
        return np.roll(values, 1) * (self.before != _LINE_END)

    def _skip_edges(self, is_anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Link each occurrence of an anchor word to its nearest preceding anchor in the text, or to its first if none precedes."""
        group_keys = self.words.text * len(self.folded) + self.keys
        anchors = np.flatnonzero(is_anchor)
        if not len(anchors):
            return anchors, anchors
        anchor_keys, first_indices = np.unique(group_keys[anchors], return_index=True)
        repeats = np.flatnonzero(
            pc.is_in(group_keys, pa.array(anchor_keys)).to_numpy(zero_copy_only=False)
        )
        repeats = repeats[np.argsort(group_keys[repeats], kind="stable")]

        latest_anchor = np.maximum.accumulate(
            np.where(is_anchor[repeats], np.arange(len(repeats)), -1)
        )
        prev_anchor = np.concatenate([[-1], latest_anchor[:-1]])
        has_prev = (prev_anchor >= 0) & (
            group_keys[repeats[prev_anchor]] == group_keys[repeats]
        )
        sources = np.where(
            has_prev,
            repeats[prev_anchor],
            anchors[first_indices][np.searchsorted(anchor_keys, group_keys[repeats])],
        )
        return sources[sources != repeats], repeats[sources != repeats]

    def places(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end code point offsets of each token span."""
        words = self.words
        text_idx = self.words.text[first_tokens]
        continuation_offsets = np.flatnonzero(words.look_up(~UTF8_START_BYTE))
        byte_offsets = (
            words.offsets[text_idx],
            words.starts[first_tokens],
            words.ends[last_tokens],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in byte_offsets
        )
        return text_idx, start - text_start, end - text_start
