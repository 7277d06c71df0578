"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fitloom.functions.arrays import list_lengths
from fitloom.llm.corpus import WorkerSingleton
from fitloom.llm.words import TokenizedTexts, split_batches, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_DEFINITION_BYTES = 64 * 2**20
ENCODING_BATCH_BYTES = 4 * 2**20
MEMO_BYTES = 48 * 2**20
# The tokenizer uses about 100 bytes of memory per byte of input text in a call.
TOKENIZER_CALL_BYTES = 2**16
WORDS_PER_LINE = 128

# This pipeline lowercases its input, and no token or rule crosses whitespace or the boundary of a run of letters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer is known to encode lowercased words independently, with an end-of-word suffix."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<[^\s.,]*>", token["content"])
            for token in config["added_tokens"]
        )
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and not config["model"].get("dropout")
    )


def _assemble_token_ids(
    texts: TokenizedTexts, ids_by_word: pa.ListArray
) -> pa.ListArray:
    """Build each text's token ids from the token ids of the vocabulary words."""
    ordered_ids = ids_by_word.take(texts.codes)
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(texts.offsets), ordered_ids.values
    )


class Encoder:
    """Encodes texts without truncating them or adding special tokens.

    If the tokenizer drops whitespace and encodes words independently, each distinct word is encoded once and
    cached, up to ``MEMO_BYTES``. Both paths produce the same token ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark allocates one core per task, so the tokenizer must not spawn its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = encodes_words_independently(json.loads(tokenizer_json))
        self.memo = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in split_batches(
            [pa.record_batch({"text": texts})], max_bytes=TOKENIZER_CALL_BYTES
        ):
            encodings = self.tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_letter_runs(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words, joining them into lines for speed and splitting the ids at end-of-word tokens."""
        line_offsets = np.append(
            np.arange(0, len(words), WORDS_PER_LINE), len(words)
        ).astype(np.int32)
        ids = self._encode_each(
            pc.binary_join(pa.ListArray.from_arrays(line_offsets, words), " ")
        ).values
        word_ends = np.flatnonzero(self.ends_word[ids.to_numpy()]) + 1
        # The tokenizer may use a different Unicode version and split a word at an unrecognized letter.
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, word_ends).astype(np.int32), ids)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only cache misses. A full cache keeps its oldest half."""
        word_indices = pc.index_in(self.memo["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        cache = self.memo
        for mask, encode in (
            (is_alpha, self._encode_letter_runs),
            (~is_alpha, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(cache) + np.arange(len(misses))
            cache = pa.concat_tables(
                [
                    cache,
                    pa.table(
                        {"word": words.take(misses), "ids": encode(words.take(misses))}
                    ),
                ]
            )
        cache = cache.combine_chunks()
        self.memo = (
            cache
            if cache.nbytes <= MEMO_BYTES
            else cache.slice(0, len(cache) * MEMO_BYTES // cache.nbytes // 2)
        )
        return cache["ids"].take(cache_indices).combine_chunks()

    def _encode_words(self, vocabulary: pa.Array) -> pa.ListArray:
        """Encode distinct words. "Word," and "word." are looked up as the same word plus a punctuation mark."""
        parts = split_words(
            pc.replace_substring_regex(vocabulary, "([a-z])([.,])", r"\1 \2")
        )
        raw_words = parts.vocabulary
        normalized = pc.if_else(
            pc.utf8_is_alpha(raw_words), pc.ascii_lower(raw_words), raw_words
        ).dictionary_encode()
        return _assemble_token_ids(
            parts, self._look_up(normalized.dictionary).take(normalized.indices)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if not self.wordwise:
            return self._encode_each(texts)
        words = split_words(texts.cast(pa.string()))
        return _assemble_token_ids(words, self._encode_words(words.vocabulary))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        if not self.wordwise:
            return list_lengths(self._encode_each(texts)).astype(np.int64)
        words = split_words(texts.cast(pa.string()))
        return words.sum_per_text(
            list_lengths(self._encode_words(words.vocabulary)).astype(np.int64)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> WorkerSingleton:
    """Broadcast a tokenizer file to the executors, where each worker builds and reuses one ``Encoder``.

    Defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    if os.path.getsize(path) > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES:,} bytes")
    with open(path, encoding="utf-8") as file:
        return WorkerSingleton(spark, file.read(), Encoder)
