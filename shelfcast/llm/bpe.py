"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

The vocabulary is broadcast and each task encodes its own rows, so no shuffle is needed.
"""

import heapq
import json
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.columns import or_empty, temp_column_name

_NO_MERGE = sys.maxsize
_SHORT_WORD_BYTES = 128
_WORD_CACHE_SIZE = 170_000
_ROWS_PER_BATCH = 256


class Vocabulary(NamedTuple):
    """The lookup tables and pre-tokenization pattern of a byte-level BPE tokenizer."""

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]
    word_pattern: re.Pattern


def load_vocabulary(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format from `directory` or `TOKENIZER_DIR`."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    spec = json.loads(path.read_text(encoding="utf-8"))
    _check_supported(spec, path)
    ids = spec["model"]["vocab"]
    pairs = spec["model"]["merges"]
    char_to_byte = _build_byte_alphabet()
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = {
        i: bytes(map(char_to_byte.get, key))
        for key, i in ids.items()
        if key not in special_ids
    }
    tokens |= {i: text.encode() for text, i in special_ids.items()}
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in pairs]
    return Vocabulary(
        tokens=[tokens.get(i, b"") for i in range(max(tokens) + 1)],
        byte_ids=[ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        ranks={
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        },
        merged_ids=[ids[left + right] for left, right in merges],
        special_ids=special_ids,
        word_pattern=_build_word_pattern(),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Replace `text_col` with `token_ids`, without adding special tokens, truncating or padding.

    The ids are an array or, if `packed`, the little-endian 32-bit integers that training data
    loaders read. If `decoded`, they are also decoded into a `decoded` column in the same pass.

    Special token strings in the text are encoded as those tokens. Null text is treated as empty and
    yields no ids. Rows are encoded independently, so duplicate rows and other columns pass through,
    except that columns named like an output are overwritten. Empty input yields empty output.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        encoded = [codec.encode(text.as_py()) for text in texts]
        id_lists = pa.array(
            [np.frombuffer(ids, "<i4") for ids in encoded], pa.list_(pa.int32())
        )
        token_ids = pa.array(encoded, pa.binary()) if packed else id_lists
        return [token_ids, codec.decode(id_lists)] if decoded else [token_ids]

    output_ddl = "token_ids binary" if packed else "token_ids array<int>"
    if decoded:
        output_ddl += ", decoded string"
    return _convert_column(
        docs.withColumn(text_col, or_empty(text_col)),
        text_col,
        output_ddl,
        vocabulary,
        encode_batch,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Replace `ids_col` with its `decoded` text, including special tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Other columns are handled as in `encode`.
    """
    df = encoded.withColumn(ids_col, coalesce(col(ids_col).cast("array<int>"), array()))
    return _convert_column(
        df, ids_col, "decoded string", vocabulary, lambda codec, x: [codec.decode(x)]
    )


def _convert_column(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    vocabulary: Vocabulary,
    convert: Callable,
) -> DataFrame:
    """Replace `input_col` with the outputs of `convert`, slicing batches to keep results small."""
    output_fields = StructType.fromDDL(output_ddl)
    temp_col = temp_column_name("source")
    df = df.withColumn(temp_col, col(input_col)).drop(input_col, *output_fields.names)
    # `mapInArrow` does not support all column names, so temporarily rename columns by position.
    renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    schema = StructType([*renamed.schema[:-1], *output_fields])
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or _Codec(Vocabulary(*broadcast_vocabulary.value))
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                *passthrough, values = batch.slice(start, _ROWS_PER_BATCH).columns
                yield pa.record_batch(
                    [*passthrough, *convert(codec, values)], names=schema.names
                )

    return renamed.mapInArrow(convert_partition, schema).toDF(
        *df.columns[:-1], *output_fields.names
    )


class _WordIdCache(dict):
    """Bounded cache of packed token ids by word, computed on first access."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        byte_ids = [*map(self._vocabulary.byte_ids.__getitem__, word.encode())]
        if len(byte_ids) > _SHORT_WORD_BYTES:
            return _pack_ids(merge_long_word(byte_ids, self._vocabulary))
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        packed_ids = self[word] = _pack_ids(
            merge_short_word(byte_ids, self._vocabulary)
        )
        return packed_ids


class _Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._vocabulary = vocabulary
        self._word_ids = _WordIdCache(vocabulary)
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.binary())

    def encode(self, text: str) -> bytes:
        encoded = []
        for i, segment in enumerate(self._specials.split(text)):
            if i % 2:
                encoded.append(_pack_ids([self._vocabulary.special_ids[segment]]))
            else:
                words = self._vocabulary.word_pattern.findall(segment)
                encoded += map(self._word_ids.__getitem__, words)
        return b"".join(encoded)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def merge_short_word(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a word's token ids in place, using a flat array of adjacent-pair ranks.

    Each step scans for the lowest rank, merges that pair and updates the two neighbouring ranks.
    """
    get_rank = vocabulary.ranks.get
    ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        pos = ranks.index(min_rank)
        ids[pos] = vocabulary.merged_ids[min_rank]
        del ids[pos + 1], ranks[pos]
        if pos > 0:
            ranks[pos - 1] = get_rank((ids[pos - 1], ids[pos]), _NO_MERGE)
        if pos < len(ranks):
            ranks[pos] = get_rank((ids[pos], ids[pos + 1]), _NO_MERGE)
    return ids


def merge_long_word(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply merges in the same order as `merge_short_word`, using a heap to avoid quadratic time."""
    sentinel = -1
    ids = [sentinel, *ids, sentinel]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def get_rank(pos: int) -> int:
        return vocabulary.ranks.get((ids[pos], ids[next_pos[pos]]), _NO_MERGE)

    heap = sorted((get_rank(pos), pos) for pos in range(len(ids) - 1))
    while heap[0][0] != _NO_MERGE:
        rank, pos = heapq.heappop(heap)
        if rank == get_rank(pos):
            ids[pos], ids[next_pos[pos]] = vocabulary.merged_ids[rank], sentinel
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            heapq.heappush(heap, (get_rank(prev_pos[pos]), prev_pos[pos]))
            heapq.heappush(heap, (get_rank(pos), pos))
    return [token_id for token_id in ids if token_id != sentinel]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_byte_alphabet() -> dict[str, int]:
    """Map the tokenizer file's characters to bytes; visible bytes represent themselves."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _build_word_pattern() -> re.Pattern:
    """Build the pre-tokenization regex, expanding its Unicode classes for the faster `re` engine.

    `regex` may support a newer Unicode version than `tokenizers`, which would treat the newest
    letters and digits as symbols. Those are checked against `tokenizers` so that the splits match.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def get_code_points(unicode_class: str) -> np.ndarray:
        matches = regex.findall(unicode_class, all_chars)
        supported = (
            c
            for c in matches
            if unicodedata.category(c) != "Cn" or len(pre_tokenize(f"!{c}")) > 1
        )
        return np.fromiter(map(ord, supported), int)

    def to_ranges(code_points: np.ndarray) -> str:
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    def build_run_pattern(code_points: np.ndarray) -> str:
        """Guard the ranges above U+FFFF with a lookahead, since `re` tests those one by one."""
        bmp = to_ranges(code_points[code_points <= 0xFFFF])
        non_bmp = to_ranges(code_points[code_points > 0xFFFF])
        return f"(?:[{bmp}]++|(?=[^\\0-\\uffff])[{non_bmp}])++"

    letters, digits, spaces = map(get_code_points, (r"\p{L}", r"\p{N}", r"\s"))
    space_ranges = to_ranges(spaces)
    symbol_class = f"[^{to_ranges(spaces)}{to_ranges(letters)}{to_ranges(digits)}]"
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)| ?{build_run_pattern(letters)}| ?{build_run_pattern(digits)}| ?{symbol_class}+"
        f"|[{space_ranges}]+(?![^{space_ranges}])|[{space_ranges}]+"
    )


def _check_supported(spec: dict, path: Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
