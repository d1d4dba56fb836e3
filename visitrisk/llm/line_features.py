"""Per-line features for the quality classifier. No feature depends on a language's vocabulary."""

import string
from dataclasses import dataclass

import numpy as np

from visitrisk.llm.texts import (
    Texts,
    Words,
    chain,
    flag_duplicates,
    offsets_to_segment_ids,
    segment_sum,
)

FEATURES = (
    "words",
    "share_of_text",
    "word_length",
    "short_words",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "separators",
    "symbols",
    "stutter",
    "repeated_pairs",
    "closed",
)

# Character classes by byte value. Any other byte starts a character that is treated as a lowercase letter.
_CHAR_CLASSES = {
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "exclamation": b"!",
    "separator": b"|/\\_=~",
    "symbol": b"#*$%&<>@^+[]{}`",
    "continuation": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CHAR_CLASS = np.select(
    [
        np.isin(np.arange(256), list(class_bytes))
        for class_bytes in _CHAR_CLASSES.values()
    ],
    range(len(_CHAR_CLASSES)),
    len(_CHAR_CLASSES),
)
_TERMINAL_PUNCTUATION = list(b'.?!"')
_SHORT_WORD_BYTES = 3
# Scale down neighbour features so that a shared regularisation penalty favours a line's own features.
_NEIGHBOUR_SCALE = 0.25


@dataclass(frozen=True)
class Lines:
    """Features and character counts of non-blank lines, with the offset of each text's first line."""

    features: np.ndarray
    characters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Lines":
        words = Words.of(texts)
        words_after_newline = np.searchsorted(
            words.starts, np.flatnonzero(texts.data == ord("\n"))
        )
        word_offsets = np.union1d(words_after_newline, words.offsets)
        byte_offsets = words.spelling.offsets[word_offsets]
        n_words = np.diff(word_offsets)

        n_classes = len(_CHAR_CLASSES) + 1
        bin_ids = (
            offsets_to_segment_ids(byte_offsets) * n_classes
            + _BYTE_TO_CHAR_CLASS[words.spelling.data]
        )
        class_counts = dict(
            zip(
                _CHAR_CLASSES,
                np.bincount(bin_ids, minlength=len(n_words) * n_classes)
                .reshape(-1, n_classes)
                .T,
            )
        )
        n_chars = np.diff(byte_offsets) - class_counts["continuation"]

        prev_hashes = np.roll(words.hashes, 1)
        prev_hashes[word_offsets[:-1]] = 0
        bigram_hashes = chain(
            chain(offsets_to_segment_ids(word_offsets), prev_hashes), words.hashes
        )
        is_short = np.diff(words.spelling.offsets) <= _SHORT_WORD_BYTES
        line_offsets = np.searchsorted(word_offsets, words.offsets)

        # Smooth the rates so that a line of one or two words gives only a weak signal.
        def rate_per_word(count: np.ndarray) -> np.ndarray:
            return np.minimum(count / (n_words + 2), 1)

        feature_values = {
            "words": np.log(n_words.clip(max=400)) / 6,
            "share_of_text": np.sqrt(
                n_words / np.diff(words.offsets)[offsets_to_segment_ids(line_offsets)]
            ),
            "word_length": np.log((n_chars / n_words).clip(1, 50)) / 4,
            "short_words": rate_per_word(segment_sum(word_offsets, is_short)),
            "capitals": class_counts["capital"] / (n_chars + 8),
            "digits": class_counts["digit"] / (n_chars + 8),
            "punctuation": rate_per_word(class_counts["punctuation"]),
            "exclamations": rate_per_word(class_counts["exclamation"]),
            "separators": rate_per_word(class_counts["separator"]),
            "symbols": rate_per_word(class_counts["symbol"]),
            "stutter": rate_per_word(
                segment_sum(word_offsets, prev_hashes == words.hashes)
            ),
            "repeated_pairs": rate_per_word(
                segment_sum(word_offsets, flag_duplicates(bigram_hashes))
            ),
            "closed": np.isin(
                words.spelling.data[byte_offsets[1:] - 1], _TERMINAL_PUNCTUATION
            ),
        }
        features = np.stack([feature_values[name] for name in FEATURES], axis=1).astype(
            np.float32
        )
        return cls(features, n_chars, line_offsets)


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate a bias term, each line's features, and the scaled features of the previous and next lines.

    The first and last lines of a sequence use their own features in place of the missing neighbour.
    """
    line_ids = np.arange(len(features))
    segment_ids = offsets_to_segment_ids(offsets)
    prev_ids = np.maximum(line_ids - 1, offsets[segment_ids])
    next_ids = np.minimum(line_ids + 1, offsets[segment_ids + 1] - 1)
    neighbour_features = _NEIGHBOUR_SCALE * np.hstack(
        [features[prev_ids], features[next_ids]]
    )
    return np.hstack([np.ones((len(line_ids), 1)), features, neighbour_features])
