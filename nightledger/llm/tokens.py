"""Tokenize documents and split the token ids into pieces no longer than a training sequence."""

import os
from collections.abc import Iterator, Sequence
from itertools import batched
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from nightledger.llm.documents import configure_arrow_batch_size, text_slices

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_WORD_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_PIECE_COLUMNS = ("start", "length", "doc_tokens")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Return one row per piece: ``doc_id, start, length, doc_tokens`` and ``ids`` packed as little-endian uint32.

    Each text is tokenized in full, without adding the tokenizer's special tokens, and ``eos_id`` is appended. The
    result is split only at multiples of ``max_length``. The tokenizer file, in the ``tokenizers`` library's format,
    is read on the driver and broadcast to the executors.

    A null or empty text yields one piece containing only ``eos_id``. Rows with null or duplicate ids are still
    tokenized. Empty input returns no rows. Other columns are not read.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([texts.schema["doc_id"]])
    for name in _PIECE_COLUMNS:
        schema.add(name, "long")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = _CachingTokenizer(
                tokenizer_bc.value["definition"]
            )
        encoder = tokenizer_bc.value["encoder"]
        for batch in batches:
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                ids, counts = encoder.encode(batch["text"][rows])
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    np.insert(ids, np.cumsum(counts), eos_id),
                    counts + 1,
                    max_length,
                )

    return texts.mapInArrow(tokenize, schema.add("ids", "binary"))


class _CachingTokenizer:
    """A tokenizer wrapper that caches token ids per distinct word, provided the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " One\ttwo's,  three\r\n(4)\v5\f. "
        self._by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            ids = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
            return np.concat(ids), np.array(list(map(len, ids)))
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        counts = self._bounds[1:][cache_indices] - starts
        word_ends = np.cumsum(counts, dtype=np.int32)
        ids = self._word_ids[
            np.repeat(starts - word_ends + counts, counts)
            + np.arange(word_ends[-1], dtype=np.int32)
        ]
        return ids, np.diff(
            word_ends[np.cumsum(word_lists.value_lengths().to_numpy()) - 1], prepend=0
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids, self._bounds = np.zeros(0, ID_TYPE), np.zeros(1, np.int32)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if self._words.nbytes + self._word_ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1, np.int32)
        input_indices = pc.index_in(self._words, words)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        if len(misses):
            ids, counts = zip(
                *map(
                    self._encode_words,
                    batched(misses.to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
                )
            )
            self._words = pa.concat_arrays([self._words, misses])
            self._bounds = np.concat(
                [
                    self._bounds,
                    len(self._word_ids) + np.cumsum(np.concat(counts), dtype=np.int32),
                ]
            )
            self._word_ids = np.concat([self._word_ids, *ids])
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word counts. One batched call is much faster than one per word."""
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
        return np.array(encoded.ids, ID_TYPE), np.diff(
            np.searchsorted(token_starts, word_ends), prepend=0
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split concatenated token ids into per-document pieces of at most ``max_length`` tokens."""
    n_pieces = -(-doc_tokens // max_length)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    start = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    ) * max_length
    length = np.minimum(doc_tokens[doc_indices] - start, max_length)
    packed_ids = pa.array(
        [piece.tobytes() for piece in np.split(ids, np.cumsum(length)[:-1])],
        pa.binary(),
    )
    columns = [
        doc_ids.take(doc_indices),
        start,
        length,
        doc_tokens[doc_indices],
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", *_PIECE_COLUMNS, "ids"])
