"""Encode text as token ids using vocabulary files from the ``tokenizers`` library."""

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txrisk.llm.arrays import lengths_to_offsets
from txrisk.llm.segments import TOKEN_DTYPE, encode_by_segments, token_bytes

# ASCII and Latin-1 letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")

# Synthetic text that covers every kind of segment boundary.
_PROBE_TEXT = "It's a test, isn't it.  Two\tgaps \n\nand é 12 345 x.y,z... (end) ?\r\n of the line "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes chunks of texts on the executors and appends ``end_id`` to each text.

    No special tokens are added, and any that appear in a text are encoded as ordinary text. If the
    tokenizer produces the same ids for a probe text with and without segmentation, only distinct
    segments are encoded. Plain words are passed directly to the tokenizer's model if its normaliser
    and pre-tokenizer amount to a per-character translation.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._respelling = _build_translation_table(tokenizer)
        # Each worker deserialises a broadcast once, so all of its tasks share one segment cache.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))
        ids, _ = encode_by_segments(pa.array([_PROBE_TEXT]), self._encode_segments, {})
        self._by_segments = np.array_equal(ids, self._encode_whole([_PROBE_TEXT])[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        ids, offsets = self.encode_open(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_open(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``encode``, but without appending ``end_id``."""
        if self._by_segments:
            return encode_by_segments(
                texts, self._encode_segments, memo=self._shared.value[1]
            )
        return self._encode_whole(texts.to_pylist())

    def _tokenizer(self) -> Tokenizer:
        tokenizer, _ = self._shared.value
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self._tokenizer()
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        tokenizer = self._tokenizer()
        translation_table = self._respelling
        tokenize = tokenizer.model.tokenize
        ids, offsets = [], [0]
        for segment in segments:
            if translation_table and _PLAIN_WORD_PATTERN.fullmatch(segment):
                ids += [
                    token.id for token in tokenize(segment.translate(translation_table))
                ]
            else:
                ids += tokenizer.encode(segment, add_special_tokens=False).ids
            offsets.append(len(ids))
        return (
            token_bytes(ids, np.array(offsets)).to_numpy(zero_copy_only=False).tolist()
        )


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each plain-word character to its model input; return None if no such mapping applies."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is None:
        return None
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        not token.special and _PLAIN_WORD_PATTERN.fullmatch(token.content + "a")
        for token in added_tokens
    ):
        return None
    table = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    table[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(table[ord("a")])
    probes = _LETTERS, f" {_LETTERS[::-1]}"
    is_equivalent = all(
        pre_tokenize(word) == [word.translate(table)] for word in probes
    )
    return table if is_equivalent else None
