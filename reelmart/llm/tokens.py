"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from reelmart.llm.arrays import sizes_to_offsets
from reelmart.llm.texts import map_texts

# Maximum number of distinct words whose token ids each worker caches (about 40 MB).
WORD_CACHE_SIZE = 1_000_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODE_BATCH_SIZE = 256
_STEMS_PER_LINE = 32
# Covers every ASCII whitespace character, next to text that a tokenizer might merge across it.
_WHITESPACE_PROBE = (
    " One two  3 45\tsix.\n'll (seven)\r\né \u0301x\x0b!\x0c? 中 文 new york\n\n"
)
# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Count the tokens in each untruncated text, plus one end-of-text token. Null is treated as empty."""
    get_encoder = broadcast_encoder(tokenizer_path)
    return (
        map_texts(
            lambda texts: get_encoder().encode(texts).value_lengths().cast(pa.int64()),
            "long",
            text,
        )
        + 1
    )


class Encoder:
    """Caching encoder that produces exactly the same ids as the underlying tokenizer.

    If tokenization never crosses whitespace, each word is encoded only once. If it is also case-insensitive, splits
    off punctuation and uses an end-of-word suffix, "Word", "word," and "word." share the encoding of their stem.
    """

    def __init__(
        self, definition: str, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(texts))
            for texts in ([_WHITESPACE_PROBE], _WHITESPACE_PROBE.split())
        )
        self.is_wordwise = full_text_ids.flatten() == per_word_ids.flatten()
        self._word_ends = _word_ends(self._tokenizer)
        self.shares_stems = (
            self.is_wordwise
            and len(self._word_ends) > 0
            and _can_normalize_plain_words(self._tokenizer)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self.is_wordwise:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return _encode_parts(
            words, self._ids_of_variants if self.shares_stems else self._ids_of_words
        )

    def _ids_of_variants(self, words: pa.Array) -> pa.ListArray:
        return _encode_parts(_split_stems_and_punctuation(words), self._ids_of_words)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words)
        hits = input_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = (self._encode_words if self.shares_stems else self._encode_each)(
            words.take(misses)
        )
        ids = pa.concat_arrays([self._ids.filter(input_indices.is_valid()), new_ids])
        # The cache never evicts, because the words seen first tend to be the most frequent.
        if free_slots := self._remembered_words - len(self._words):
            self._words = pa.concat_arrays(
                [self._words, words.take(misses[:free_slots])]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids[:free_slots]])
        return ids.take(np.argsort(np.append(hits, misses)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining stems into lines to amortize call overhead and splitting at end-of-word tokens."""
        is_stem = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        stems = np.flatnonzero(is_stem)
        non_stems = np.flatnonzero(~is_stem)
        line_starts = np.append(np.arange(0, len(stems), _STEMS_PER_LINE), len(stems))
        ids = self._encode_each(
            pc.binary_join(
                pa.ListArray.from_arrays(line_starts, words.take(stems)), " "
            )
        ).values
        end_offsets = np.flatnonzero(np.isin(ids.to_numpy(), self._word_ends)) + 1
        if len(end_offsets) != len(stems):
            return self._encode_each(words)
        encoded = [
            pa.ListArray.from_arrays(np.append(0, end_offsets), ids),
            self._encode_each(words.take(non_stems)),
        ]
        return pa.concat_arrays(encoded).take(np.argsort(np.append(stems, non_stems)))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


def broadcast_encoder(tokenizer_path: str) -> Callable[[], Encoder]:
    """Broadcast the file and return a getter that caches each worker's encoder in the broadcast value across tasks."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = SparkSession.active().sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _encode_parts(
    parts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids for each list of strings, passing each distinct string to `encode_fn` once."""
    dict_encoded = parts.flatten().dictionary_encode()
    ids = encode_fn(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _split_stems_and_punctuation(words: pa.Array) -> pa.ListArray:
    """Split each plain word into its ASCII-lowercased stem and punctuation. Other words become `[word, ""]`."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    lowercased = pa.concat_arrays([pc.if_else(is_plain, pc.ascii_lower(words), words)])
    sizes = pc.binary_length(words)
    stem_sizes = pc.if_else(
        is_plain, pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION)), sizes
    )
    offsets = sizes_to_offsets(
        np.column_stack([stem_sizes, pc.subtract(sizes, stem_sizes)]).ravel()
    ).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), lowercased.buffers()[2]
    )
    return pa.ListArray.from_arrays(np.arange(0, len(parts) + 1, 2, np.int32), parts)


def _word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """Return the ids of tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    return np.array(
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
    )


def _can_normalize_plain_words(tokenizer: Tokenizer) -> bool:
    """Check whether plain words pre-tokenize identically before and after `_split_stems_and_punctuation`."""
    added_token_chars = (
        set(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    )
    if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
        chars <= {*_LETTERS, *_PUNCTUATION} for chars in added_token_chars
    ):
        return False

    def pre_tokenize(*texts: str) -> list[str]:
        normalized = map(tokenizer.normalizer.normalize_str, texts)
        return [
            piece
            for text in normalized
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    words = [
        3 * letter + suffix
        for letter, suffix in product(_LETTERS, ["", *_PUNCTUATION, _PUNCTUATION])
    ]
    splits = _split_stems_and_punctuation(pa.array(words)).to_pylist()
    return len(pre_tokenize(_LETTERS)) == 1 and all(
        pre_tokenize(word) == pre_tokenize(*parts) for word, parts in zip(words, splits)
    )
