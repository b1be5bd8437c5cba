"""Byte-pair encoding (BPE) and decoding of a corpus, matching the ``tokenizers`` library's ids.

Each task splits its texts into chunks at spaces, encodes each distinct chunk once using the
segment trees in :mod:`wearline.llm.merge_tree`, and reuses the token ids for every occurrence.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from wearline.llm.arrays import (
    binary_array,
    slice_batches,
    list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from wearline.llm.corpus import select_clean_texts
from wearline.llm.merge_tree import GAP, Merges

# The two supported pre-tokenizer patterns. Neither looks past a space that follows a word.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACELESS_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SLICE_BYTES = 2 << 20
# Limits for the per-task cache of encoded chunks, which is shared across slices.
_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 63


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairCodec:
    """Byte-level BPE tokenizer loaded from a JSON file, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._word_pattern = regex.compile(_word_pattern(config))
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = [
            *map(regex.escape, sorted(self._specials, key=len, reverse=True)),
            "(?!)",
        ]
        self._special = regex.compile(f"({'|'.join(special_patterns)})")
        # Below the combining marks (U+0300), all Unicode versions agree and NFC is a no-op.
        self._beyond_latin = regex.compile(
            "|".join([r"[^\x00-\u02FF]", *special_patterns])
        )

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        self._byte_of = {256 + index: byte for index, byte in enumerate(unprintable)}
        alphabet = [
            chr(256 + unprintable.index(b)) if b in unprintable else chr(b)
            for b in range(256)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + self._word_end] for char in alphabet])
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        self._merges = Merges(*np.array(merges, np.int64).reshape(-1, 3).T.copy())

        bytes_by_id = {
            token_id: self._spelling(token) for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(n, b"") for n in range(max(bytes_by_id) + 2)]
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each slice of the input with its flattened token ids and per-text offsets."""
        cache: dict[bytes, bytes] = {}
        for batch in slice_batches(batches, _SLICE_BYTES):
            data, text_offsets = get_bytes_and_offsets(batch["text"])
            chunk_offsets = _chunk_offsets(data, text_offsets)
            chunks = binary_array(data, chunk_offsets).dictionary_encode()
            distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
            encoded = np.array(list(map(cache.get, distinct_chunks)), object)
            cache_misses = np.flatnonzero(np.equal(encoded, None))
            encoded[cache_misses] = self._encode_chunks(distinct_chunks[cache_misses])
            if len(cache) < _MAX_CACHED_CHUNKS:
                new_entries = zip(distinct_chunks[cache_misses], encoded[cache_misses])
                cache.update(
                    entry
                    for entry in new_entries
                    if len(entry[0]) <= _MAX_CACHED_CHUNK_BYTES
                )
            ids, offsets = get_bytes_and_offsets(
                pa.array(encoded, pa.binary()).take(chunks.indices)
            )
            yield batch, ids.view("<i4"), offsets[
                np.searchsorted(chunk_offsets, text_offsets)
            ] // 4

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        flat_ids = np.minimum(
            ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
        )
        data, offsets = get_bytes_and_offsets(self._spellings.take(flat_ids))
        text_offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string())

    def _bytes_of(self, chars: str) -> bytes:
        return chars.translate(self._byte_of).encode("latin-1")

    def _spelling(self, token: str) -> bytes:
        stripped = token.removesuffix(self._word_end)
        return self._bytes_of(stripped) + (b" " if stripped != token else b"")

    def _words(self, chunk: bytes) -> list[str | bytes]:
        """Split a chunk into words, prefixing special tokens with 0xFF (never valid in UTF-8)."""
        text = chunk.decode()
        if not self._beyond_latin.search(text):
            return self._word_pattern.findall(
                text.lower() if self._normaliser else text
            )
        words = []
        for part in self._special.split(text):
            if part in self._specials:
                words.append(b"\xff" + part.encode())
            else:
                normalised = (
                    self._normaliser.normalize_str(part) if self._normaliser else part
                )
                words += [
                    self._bytes_of(w)
                    for w, _ in self._splitter.pre_tokenize_str(normalised)
                ]
        return words

    def _encode_chunks(self, chunks: np.ndarray) -> np.ndarray:
        """Return each chunk's token ids, packed as little-endian int32 bytes."""
        words_by_chunk = list(map(self._words, chunks))
        words = pa.array(
            list(chain.from_iterable(words_by_chunk)), pa.binary()
        ).dictionary_encode()
        data, offsets = get_bytes_and_offsets(words.dictionary)
        symbols = self._inner_ids[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self._final_ids[data[last_byte_idx]]
        symbols = self._merges.apply(symbols, offsets)
        for word_idx in np.flatnonzero(data[offsets[:-1]] == 0xFF):
            start, end = offsets[word_idx : word_idx + 2]
            symbols[start:end] = GAP
            symbols[start] = self._specials[str(data[start + 1 : end], "utf-8")]
        is_token = symbols != GAP
        ids_by_word = binary_array(
            symbols[is_token].astype("<i4"), 4 * lengths_to_offsets(is_token)[offsets]
        )
        ids, word_offsets = get_bytes_and_offsets(ids_by_word.take(words.indices))
        first_word_idx = lengths_to_offsets(
            np.fromiter(map(len, words_by_chunk), np.int64, len(words_by_chunk))
        )
        return binary_array(ids, word_offsets[first_word_idx]).to_numpy(
            zero_copy_only=False
        )


def _word_pattern(config: dict) -> str:
    """Validate that the tokenizer config is supported and return its pre-tokenizer pattern."""
    model = config["model"]
    normaliser = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *leading_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] == "BPE"
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["ignore_merges"]
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
    ):
        if not leading_steps and last_step["use_regex"] and normaliser is None:
            return _BYTE_LEVEL_WORD_PATTERN
        if (
            [step.get("pattern") for step in leading_steps]
            == [{"Regex": _SPACELESS_WORD_PATTERN}]
            and (leading_steps[0]["behavior"], leading_steps[0]["invert"])
            == ("Removed", True)
            and not last_step["use_regex"]
            and (normaliser or {}).get("normalizers") == _SPACELESS_NORMALISERS
        ):
            return _SPACELESS_WORD_PATTERN
    raise ValueError(
        "Only plain byte-level BPE and lower-case BPE with word ends are supported."
    )


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets: text boundaries and spaces known to follow a visible character."""
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 upwards are never whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (data[1:] == 0x20)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode_texts(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, matching special tokens but not adding any.

    Null or empty text produces an empty array. Duplicate rows and rows with a null id are encoded
    like any other, extra columns are ignored, and an empty corpus produces an empty result.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in codec.encode(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": list_array(ids, offsets)}
            )

    return select_clean_texts(docs_df).mapInArrow(
        encode_partition, "doc_id long, ids array<int>"
    )


def decode_ids(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a new or replaced ``text`` column, keeping special tokens.

    Null ``ids`` decode to an empty string. An end-of-word suffix decodes to a space.
    """
    ids_df = encoded_df.drop("text").withColumn("ids", F.col("ids").cast("array<int>"))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                batch_slice = batch.slice(start, 256)
                yield batch_slice.append_column(
                    "text", codec.decode(batch_slice["ids"])
                )

    return ids_df.mapInArrow(
        decode_partition,
        StructType([*ids_df.schema, StructField("text", StringType())]),
    )


def round_trip(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_ids` to use one Python worker per task, not two."""

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, flat_ids, offsets in codec.encode(batches):
            ids = list_array(flat_ids, offsets)
            columns = {"doc_id": batch["doc_id"], "ids": ids, "text": codec.decode(ids)}
            yield pa.record_batch(columns)

    return select_clean_texts(docs_df).mapInArrow(
        round_trip_partition, "doc_id long, ids array<int>, text string"
    )
