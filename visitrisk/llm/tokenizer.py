"""Load tokenizer files and encode text inside Spark tasks."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from visitrisk.errors import InputError
from visitrisk.llm.texts import Texts, to_bytes_list, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# The tokenizer is sent to every task, so cap its size.
MAX_FILE_BYTES = 64 * 2**20
# Memory budget for each Python worker's word cache, and the overhead per cached word.
_MEMORY_BYTES, _BYTES_PER_WORD = 128 * 2**20, 130

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Pre-tokenizer pattern that splits text into words, single digits and runs of punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that never cross a word boundary.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder}/{name}"


@dataclass(frozen=True)
class TokenizerFile:
    """An in-memory ``.json`` or ``.model`` tokenizer, so executors do not need a copy of the file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read a tokenizer from a local path or a URL on any file system that Spark supports."""
        if not (library := _LIBRARIES.get(Path(path).suffix)):
            raise InputError(f"Expected a .json or .model tokenizer: {path}")
        is_url = ":/" in path
        content = (
            spark.read.load(path, "binaryFile").first().content
            if is_url
            else Path(path).read_bytes()
        )
        if len(content) > MAX_FILE_BYTES:
            raise InputError(f"{path} has more than {MAX_FILE_BYTES} bytes")
        return cls(library, bytes(content))

    @property
    def digest(self) -> str:
        """Hash of the file content and the tokenizer library's name and version."""
        return sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()[:32]

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them.

        The ids match the library's output without added special tokens, truncation or padding.
        """
        return _load_encoder(self)(texts)


@lru_cache(maxsize=1)
def _load_encoder(
    file: TokenizerFile,
) -> Callable[[pa.BinaryArray], tuple[np.ndarray, np.ndarray]]:
    if file.library == "sentencepiece":
        return _TextEncoder(SentencePieceProcessor(model_proto=file.content).encode)
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_wordwise_encoding(json.loads(file.content)):
        return _CachedWordEncoder(tokenizer)
    return _TextEncoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether splitting between a word and a space, comma or period leaves the token ids unchanged."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(
            supported.items() <= first_step.items()
            for supported in _WORDWISE_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            token["rstrip"] or set(" ,.") & set(token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


@dataclass(frozen=True)
class _TextEncoder:
    """Encoder that passes each full text to the tokenizer library."""

    encode: Callable[[str], list[int]]

    def __call__(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(self.encode(text.decode(errors="replace")), ID_TYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _CachedWordEncoder:
    """Encoder that caches token ids by word on each worker and tokenizes only cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(strings)
        words = texts.cut(self._word_ends(texts))
        unique_words, indices = words.distinct()
        encoded = Texts.of(
            pa.array(self._ids_of(to_bytes_list(unique_words)), pa.binary()).take(
                indices
            )
        )
        offsets = encoded.offsets[np.searchsorted(words.offsets, texts.offsets)]
        return encoded.data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    @staticmethod
    def _word_ends(texts: Texts) -> np.ndarray:
        """Return a mask of spaces after non-whitespace, and commas or periods after a lowercase ASCII letter."""
        is_space_end = texts.is_space()
        trailing = np.flatnonzero(~texts.is_character_start())
        is_space_end[trailing] = np.isin(
            texts.data[trailing - 1].astype(int) << 8 | texts.data[trailing],
            _UNICODE_SPACE_SUFFIXES,
        )
        is_punct = (texts.data == ord(",")) | (texts.data == ord("."))
        is_lower = texts.data - ord("a") < 26
        return (texts.data == ord(" ")) & ~np.roll(
            is_space_end, 1
        ) | is_punct & np.roll(is_lower, 1)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if self._bytes > _MEMORY_BYTES:
            self._forget_newer_half()
        ids_per_word = list(map(self._known.get, words))
        if misses := [index for index, ids in enumerate(ids_per_word) if ids is None]:
            uncached = [words[index].decode(errors="replace") for index in misses]
            encoding = self._tokenizer.encode(
                uncached, is_pretokenized=True, add_special_tokens=False
            )
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(uncached) + 1))
                * ID_TYPE.itemsize
            )
            encoded = Texts(np.array(encoding.ids, ID_TYPE).view(np.uint8), offsets)
            for index, ids in zip(misses, to_bytes_list(encoded.to_arrow())):
                ids_per_word[index] = self._known[words[index]] = ids
            self._bytes += (
                _BYTES_PER_WORD * len(uncached)
                + sum(len(words[i]) for i in misses)
                + len(encoded.data)
            )
        return ids_per_word

    def _forget_newer_half(self) -> None:
        """Evict the newest entries down to half the budget, since words seen first tend to be frequent."""
        while self._bytes > _MEMORY_BYTES / 2:
            word, ids = self._known.popitem()
            self._bytes -= _BYTES_PER_WORD + len(word) + len(ids)
