"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyloom.llm.arrays import expand_ranges, lengths_to_offsets, release_memory
from keyloom.llm.frames import prepare_arrow_text
from keyloom.runtime import repartition_small_input

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

# Texts are batched into parts of about this size. Words are deduplicated per chunk of parts.
_PART_BYTES, _PARTS_PER_CHUNK = 1 << 20, 32
_WORDS_PER_BATCH = 10_000

# Upper bound for Latin, Greek and Cyrillic letters. Unicode normalization never merges two of them.
_ALPHABETS_END = 0x530

# If encoding this text word by word changes its token ids, fall back to encoding whole texts.
_PROBE_TEXT = (
    "It's  a test.\n\nOne,two... É.\u00a0\n\n x\t3.14 <|endoftext|>. A.\u0301 ΣΣ end. "
)

_PretokenizedChunk = tuple[pa.DictionaryArray, np.ndarray]


class Encoder:
    """Wrapper for a ``tokenizers`` tokenizer whose JSON definition is serialized with each task.

    Most words in a text are repeats. If the tokenizer never merges across whitespace, each chunk
    is split into words, each distinct word is encoded once, and the token ids are reassembled.
    Purely alphabetic words go directly to the tokenizer's model, which saves most of the time.
    """

    def __init__(self, path: str | None = None) -> None:
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = file.read_text(encoding="utf-8")

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield the token ids of each UTF-8 text, without adding special tokens."""
        yield from (
            self._by_words(texts) if self._splits_at_words else self._whole(texts)
        )
        release_memory()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the word cache: it outlives the model, so a worker would leak one per task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _splits_at_words(self) -> bool:
        return np.array_equal(
            *self._by_words([_PROBE_TEXT.encode()]),
            *self._whole([_PROBE_TEXT.encode()]),
        )

    @cached_property
    def _spellings(self) -> dict[str, str]:
        """The normalized, pre-tokenized form of each letter that does not split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter_forms = {}
        for letter in filter(
            str.isalpha, map(chr, range(_ALPHABETS_END if pre_tokenizer else 0))
        ):
            word = (
                normalizer.normalize_str(f" a{letter}a")
                if normalizer
                else f" a{letter}a"
            )
            (pretoken, _), *rest = pre_tokenizer.pre_tokenize_str(word)
            if not rest and pretoken[0] == pretoken[-1] == "a":
                letter_forms[letter] = pretoken[1:-1]
        return letter_forms

    @cached_property
    def _stops(self) -> np.ndarray:
        """Byte lookup table of word delimiters: ASCII punctuation not used in special tokens."""
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        delimiters = set(string.punctuation).difference(
            *(token.content for token in special_tokens)
        )
        return np.isin(np.arange(256), [ord(char) for char in delimiters])

    def _whole(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return (np.array(encoding.ids, "<u4") for encoding in encodings)

    def _by_words(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        parts = (_pretokenize(part, self._stops) for part in _iter_chunks(texts))
        for chunk in batched(parts, _PARTS_PER_CHUNK):
            yield from self._put_together(chunk)

    def _put_together(
        self, parts: Sequence[_PretokenizedChunk]
    ) -> Iterator[np.ndarray]:
        merged = pa.concat_arrays(
            [words.dictionary for words, _ in parts]
        ).dictionary_encode()
        ids, counts = self._word_ids(merged.dictionary)
        starts = lengths_to_offsets(counts)
        remaining = merged.indices.to_numpy()
        for words, text_offsets in parts:
            local_to_merged, remaining = np.split(remaining, [len(words.dictionary)])
            word_indices = local_to_merged[words.indices.to_numpy()]
            ends = lengths_to_offsets(counts[word_indices])[text_offsets[1:-1]]
            yield from np.split(
                ids[expand_ranges(starts[word_indices], counts[word_indices])], ends
            )

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        tokenizer = self._tokenizer
        model_tokenize = self._tokenizer.model.tokenize
        letters = frozenset(self._spellings)
        translation = str.maketrans(self._spellings)
        ids, ends = array("I"), array("q", [0])
        for start in range(0, len(words), _WORDS_PER_BATCH):
            for word_bytes in words[start : start + _WORDS_PER_BATCH].to_pylist():
                word = word_bytes.decode(errors="replace")
                if (stripped := word.lstrip(" \n")) and letters.issuperset(stripped):
                    ids.extend(
                        [
                            token.id
                            for token in model_tokenize(stripped.translate(translation))
                        ]
                    )
                else:
                    ids.extend(tokenizer.encode(word, add_special_tokens=False).ids)
                ends.append(len(ids))
        return np.asarray(ids, "<u4"), np.diff(ends)


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, max_length: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split only documents over ``max_length`` tokens.

    A null or empty text yields just ``end_id``. Each row is treated as a separate document, even
    if its ``doc_id`` is null or duplicated.

    Returns:
        ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, ``length``
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    end_token = np.array([end_id], "<u4").tobytes()
    piece_bytes = max_length * ID_BYTES

    @F.arrow_udf("array<binary>")
    def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = (text for batch in batches for text in batch.to_pylist())
        for part in _iter_chunks(
            ids.tobytes() + end_token for ids in encoder.encode(texts)
        ):
            pieces = [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in part
            ]
            yield pa.array(pieces, pa.list_(pa.binary()))

    exploded = F.posexplode(tokenize_udf(prepare_arrow_text(docs))).alias(
        "piece", "ids"
    )
    encoded = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", exploded
    )
    return encoded.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _iter_chunks(items: Iterable[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for item in items:
        part.append(item)
        size += sys.getsizeof(item)
        if size >= _PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _pretokenize(texts: list[bytes], delimiters: np.ndarray) -> _PretokenizedChunk:
    """Return dictionary-encoded words with leading whitespace, and each text's first word index.

    A byte in ``delimiters`` that follows an ASCII letter also starts a new word, which greatly
    reduces the number of distinct words.
    """
    data = b"".join(texts)
    bounds = lengths_to_offsets([len(text) for text in texts])
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == ord(" ")) | (codes == ord("\n"))
    is_delimiter = delimiters.take(codes)
    is_letter = (codes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_delimiter[1:] & is_letter[:-1]
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(offsets, bounds)
