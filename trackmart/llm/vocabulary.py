"""Tokenizer file loading and batch encoding with the tokenizers and SentencePiece libraries."""

from __future__ import annotations

import os
import secrets
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from trackmart.llm.batches import to_utf8_bytes

# Maps a non-empty batch of texts, as bytes, to their concatenated token ids and the token count of each text.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# A plain word is a space or line feed followed by ASCII letters or lowercase Latin-1 letters, encoded as UTF-8.
_PLAIN_WORD_PATTERN = r"\A[ \n](?:[A-Za-z]|\xC3[\x9F-\xB6\xB8-\xBF])+\z"
_PLAIN_WORD_SAMPLES = [
    " a",
    "\nThe",
    f" {string.ascii_letters}",
    " ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
]


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file: `.json` for the tokenizers library, or `.model` for SentencePiece."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, file: str) -> Vocabulary:
        """Read a local tokenizer file. A bare filename is resolved against the `TOKENIZER_DIR` environment variable."""
        path = (
            Path(file)
            if os.path.dirname(file)
            else Path(os.environ["TOKENIZER_DIR"], file)
        )
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())


@lru_cache(maxsize=2)
def batch_encoder(vocabulary: Vocabulary) -> EncodeFn:
    """Return a function that encodes each text independently, without added special tokens, truncation or padding."""
    if vocabulary.suffix == ".model":
        return _make_per_text_encoder(
            SentencePieceProcessor(model_proto=vocabulary.content)
        )
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _make_batch_encoder(tokenizer)
    if getattr(tokenizer.model, "end_of_word_suffix", None):
        fast_encode = _make_word_suffix_encoder(tokenizer)
        sample = pa.array(_PLAIN_WORD_SAMPLES, pa.binary())
        if all(map(np.array_equal, fast_encode(sample), encode(sample))):
            return _make_dispatching_encoder(fast_encode, encode)
    return encode


def _make_per_text_encoder(processor: SentencePieceProcessor) -> EncodeFn:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = processor.encode(
            [text.decode(errors="replace") for text in to_utf8_bytes(texts)],
            num_threads=1,
        )
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    return encode


def _make_batch_encoder(tokenizer: Tokenizer) -> EncodeFn:
    """Build an encoder that tokenizes a batch as one string, avoiding the cost of a result object per text.

    The library encodes the spans between added tokens independently, so a random separator token isolates the texts.
    """
    separator = f"\0{secrets.token_urlsafe(9)}"
    tokenizer.add_special_tokens([separator])

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = _ids(tokenizer, _join_to_bytes(texts, separator))
        is_separator = ids == tokenizer.token_to_id(separator)
        return (
            ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1, append=len(ids)) - 1,
        )

    return encode


def _make_word_suffix_encoder(tokenizer: Tokenizer) -> EncodeFn:
    """Build a plain-word fast path that skips the slow normaliser, for lowercase models with an end-of-word suffix."""
    minimal_tokenizer = Tokenizer(tokenizer.model)
    minimal_tokenizer.pre_tokenizer = Sequence(
        [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    vocab = minimal_tokenizer.get_vocab()
    suffix = minimal_tokenizer.model.end_of_word_suffix
    is_word_end = np.zeros(max(vocab.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
    ] = True

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = _ids(minimal_tokenizer, _join_to_bytes(words, "").lower())
        return ids, np.diff(np.flatnonzero(is_word_end[ids]), prepend=-1)

    return encode


def _make_dispatching_encoder(
    plain_word_encoder: EncodeFn, fallback_encoder: EncodeFn
) -> EncodeFn:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
        if is_plain.all():
            return plain_word_encoder(texts)
        lengths = np.empty(len(texts), np.int64)
        plain_ids, lengths[is_plain] = plain_word_encoder(texts.filter(is_plain))
        other_ids, lengths[~is_plain] = fallback_encoder(texts.filter(~is_plain))
        ids = np.empty(lengths.sum(), np.uint32)
        is_plain_token = np.repeat(is_plain, lengths)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, other_ids
        return ids, lengths

    return encode


def _join_to_bytes(texts: pa.Array, separator: str) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), separator.encode()
    )[0].as_py()


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    [encoded] = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoded.ids, np.uint32)
