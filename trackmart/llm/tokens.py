"""Compute token counts and token ids that exactly match the tokenizer library's output for whole texts.

Texts are split at boundaries that no token crosses. This bounds the tokenizer's memory use regardless of text length.
Since the pieces are about one word long, it also lets a task cache them and encode each distinct piece only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackmart.llm.arrays import lengths_to_bounds, ranges, run_bounds
from trackmart.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_binary_array,
    flatten_bytes,
    map_batches,
    slices_by_bytes,
)
from trackmart.llm.documents import select_id_and_text
from trackmart.llm.vocabulary import Vocabulary, batch_encoder

# Bytes of text to split and look up per batch, and bytes of uncached pieces to encode per tokenizer call.
BATCH_BYTES = 10 << 20
_CALL_BYTES = 32 << 10
_REMEMBERED_PIECES = 800_000

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE = "It's 12,345.6 km, e.g.  'far'.\nOf the\n\n  ends...\t \nÉté  ΟΔΟΣ 東京 a.b,c;\n<|endoftext|> in a .\n"


def find_safe_split_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return `text_bounds` with additional split points that no token crosses.

    Splits are added where a run of spaces or newlines begins, and between an ASCII letter and a full stop or comma.
    """
    is_split = np.zeros(len(data), bool)
    for start in range(1, len(data), SLICE_BYTES):
        current_bytes = data[start : start + SLICE_BYTES]
        split_view = is_split[start : start + SLICE_BYTES]
        prev_bytes = data[start - 1 :][: len(current_bytes)]
        split_view[:] = (prev_bytes > ord(" ")) & (
            (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
        )
        splits_after_multibyte = (
            np.flatnonzero(split_view & (prev_bytes >= 0x80)) + start
        )
        is_split[splits_after_multibyte] = ~np.isin(
            data[splits_after_multibyte - 2], _WIDE_SPACE_BYTES
        )
        split_view |= ((prev_bytes | 0x20) - ord("a") < 26) & (
            (current_bytes == ord(".")) | (current_bytes == ord(","))
        )
    is_split[text_bounds[text_bounds < len(data)]] = True
    return run_bounds(is_split)


class Encoder:
    """Encodes batches of texts within one task, without adding special tokens. Null text is treated as empty.

    Splitting is only safe for tokenizers that pre-tokenize text into words. If splitting changes the encoding of a
    probe text, as it does with SentencePiece, texts are encoded whole instead.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._encode = batch_encoder(vocabulary)
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._id_bounds = np.zeros(1, np.int64)
        probe, bounds = flatten_bytes(pa.array([_PROBE]))
        unsplit_ids, split_ids = (
            self._encode(to_binary_array(probe, piece_bounds))[0]
            for piece_bounds in (bounds, find_safe_split_bounds(probe, bounds))
        )
        self.splits = np.array_equal(unsplit_ids, split_ids)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        piece_indices, bounds = self._look_up(texts)
        return np.diff(
            lengths_to_bounds(np.diff(self._id_bounds)[piece_indices])[bounds]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the bounds between texts."""
        piece_indices, bounds = self._look_up(texts)
        tokens_per_piece = np.diff(self._id_bounds)
        ids = []
        tokens_per_text = []
        for rows in slices_by_bytes(texts):
            slice_bounds = bounds[rows.start : rows.stop + 1]
            slice_indices = piece_indices[slice_bounds[0] : slice_bounds[-1]].astype(
                np.int64
            )
            lengths = tokens_per_piece.take(slice_indices)
            ids.append(
                self._ids.take(ranges(self._id_bounds.take(slice_indices), lengths))
            )
            tokens_per_text.append(
                np.diff(lengths_to_bounds(lengths)[slice_bounds - slice_bounds[0]])
            )
        return np.concatenate(ids), lengths_to_bounds(np.concatenate(tokens_per_text))

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache index of each piece and the bounds between texts, encoding and caching any new pieces."""
        if (
            len(self._pieces) > _REMEMBERED_PIECES
            or self._pieces.nbytes > 4 * BATCH_BYTES
        ):
            # Frequent pieces tend to be cached early, so evict the newest entries.
            num_retained = len(self._pieces) * 2 // 3
            self._pieces, self._id_bounds = (
                self._pieces[:num_retained],
                self._id_bounds[: num_retained + 1],
            )
            self._ids = self._ids[: self._id_bounds[-1]]
        data, text_bounds = flatten_bytes(texts)
        bounds = (
            find_safe_split_bounds(data, text_bounds)
            if self.splits
            else np.unique(text_bounds)
        )
        batch_pieces = to_binary_array(data, bounds).dictionary_encode()
        # Build the hash table from the batch's distinct pieces, as there are far fewer of them than cached pieces.
        cache_hits = pc.index_in(self._pieces, batch_pieces.dictionary)
        cache_indices = np.full(len(batch_pieces.dictionary), -1, np.int32)
        cache_indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        new_pieces = batch_pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])

        encoded = [
            self._encode(new_pieces[rows])
            for rows in slices_by_bytes(new_pieces, _CALL_BYTES if self.splits else 0)
        ]
        ids, lengths = zip((self._ids, np.diff(self._id_bounds)), *encoded)
        self._ids, self._id_bounds = np.concatenate(ids), lengths_to_bounds(
            np.concatenate(lengths)
        )
        return cache_indices[batch_pieces.indices.to_numpy()], np.searchsorted(
            bounds, text_bounds
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`. Token ids never leave the Python workers.

    No special tokens are added, and no truncation or padding is applied; special token strings within a text follow the
    tokenizer library's default handling. Null text is treated as empty, with zero bytes and zero tokens. The output has
    one row per input row regardless of id, so empty input gives empty output. No shuffle is performed.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.read(tokenizer_file)
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for rows in slices_by_bytes(batch["text"], BATCH_BYTES):
                texts = batch["text"][rows]
                counts = {
                    "n_bytes": np.diff(flatten_bytes(texts)[1]),
                    "n_tokens": encoder.lengths(texts),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], **counts})

    return map_batches(
        select_id_and_text(docs),
        count_partition_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
