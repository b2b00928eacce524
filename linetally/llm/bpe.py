"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

If a byte pair appears in no vocabulary token, no merge can span it, so the text can be split
between the two bytes. Combined with the pre-tokenizer's word boundaries, these splits produce
short fragments even in text without spaces. Each distinct fragment in a batch is encoded once,
and the results are concatenated. No shuffle is required.

Token ids use the same layout as training files: little-endian unsigned 32-bit integers packed
into one binary value per document.
"""

import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from tokenizers.pre_tokenizers import ByteLevel

from linetally.llm.arrays import concat_ranges
from linetally.llm.batches import map_texts, sanitize_text
from linetally.llm.bpe_vocabulary import Vocabulary
from linetally.llm.keys import unpack_rows
from linetally.llm.texts import CharacterClassifier, Texts

# English contraction suffixes that the pre-tokenizer splits off along with their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_MAX_CHUNK_BYTES = 2**21
_WHITE, _LETTER, _NUMBER, _OTHER = range(4)


def default_tokenizer_path(directory: str | None = None) -> str:
    """Return the GPT-2 vocabulary path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids match the ``tokenizers`` library. No special tokens are inserted, but any that appear
    literally in a text map to their ids. Null or empty text has no tokens. Rows are independent.
    """
    vocabulary = Vocabulary(tokenizer_path)
    ids = map_texts(
        lambda texts: encode(texts, vocabulary),
        sanitize_text(),
        "binary",
        _MAX_CHUNK_BYTES,
    )
    return _with_token_count(docs.withColumn("token_ids", ids))


def decode_documents(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = Vocabulary(tokenizer_path)
    ids = coalesce("token_ids", lit(b""))
    return df.withColumn(
        "decoded", map_texts(lambda ids: decode(ids, vocabulary), ids, "string")
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in a single Python UDF."""
    vocabulary = Vocabulary(tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode(ids, vocabulary)], ["ids", "decoded"]
        )

    round_trip_col = map_texts(
        round_trip, sanitize_text(), "ids binary, decoded string", _MAX_CHUNK_BYTES
    )
    packed_df = docs.select(struct("*").alias("row"), round_trip_col.alias("coded"))
    output_cols = {"token_ids": col("coded.ids"), "decoded": col("coded.decoded")}
    return _with_token_count(unpack_rows(packed_df, **output_cols))


def encode(array: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text in an Arrow array as packed token ids."""
    texts = Texts.of(array)
    starts, ends = _find_special_tokens(texts, vocabulary)
    is_boundary = word_boundaries(
        texts.data, np.concatenate([texts.offsets, starts, ends])
    )
    is_boundary[1:-1] |= forced_boundaries(texts.data, vocabulary)
    is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
    boundaries = np.flatnonzero(is_boundary)

    fragments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
    ids = vocabulary.encode_fragments(fragments.dictionary).take(fragments.indices)
    offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)].astype(
        np.int64
    )
    packed = ids.values.to_numpy().astype("<u4", copy=False).view(np.uint8)
    return Texts(packed, 4 * offsets).to_arrow()


def decode(array: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode an Arrow array of packed token ids into strings."""
    packed = Texts.of(array)
    if (packed.offsets % 4).any():
        raise ValueError("token ids must be whole 32-bit numbers")
    ids = packed.data.view("<u4")
    valid_ids = pa.array(ids, mask=ids >= len(vocabulary.tokens))
    tokens = Texts.of(vocabulary.tokens.take(valid_ids).fill_null(b""))
    joined = Texts(tokens.data, tokens.offsets[packed.offsets // 4]).to_arrow()
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def forced_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that appear in no regular token."""
    return ~vocabulary.is_joinable[(data[:-1].astype(np.uint16) << 8) | data[1:]]


def word_boundaries(data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries over all byte offsets, including the end offset.

    A word is a contraction, a whitespace run, or a run of letters, numbers or other symbols with
    an optional leading space. Whitespace before a word has its last character split off. Words
    never span an offset in ``hard_boundaries``.
    """
    classes = _tokenizer_char_classifier(data)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[hard_boundaries] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    last_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _tokenizer_char_class(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_WHITE, "\n")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _OTHER


_tokenizer_char_classifier = CharacterClassifier(_tokenizer_char_class)


def _find_special_tokens(texts: Texts, vocabulary: Vocabulary) -> np.ndarray:
    """Return the start and end byte offsets of literal special tokens in the texts."""
    data, spans = texts.data.tobytes(), []
    present = sorted(
        filter(data.__contains__, vocabulary.special_ids), key=len, reverse=True
    )
    if present:
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in pairwise(texts.offsets):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", expr("octet_length(token_ids) div 4"))
