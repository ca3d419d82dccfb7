"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenised independently across tasks. A
chunk that starts mid-word may have incorrect initial boundaries. However, the split pattern has no
lookbehind, so all boundaries are correct from the first one shared with the previous chunk. Chunks
are merged at that boundary and the resulting pre-tokens are encoded. The token ids are identical to
those of the unchunked text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    struct,
)

from reconkit.llm.arrays import (
    limit_arrow_batch_size,
    build_list_array,
    lengths_to_offsets,
)
from reconkit.llm.columns import select_keyed_texts
from reconkit.llm.vocabulary import PreTokenEncoder, Vocabulary

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256

# Maximum lookahead past a pre-token. Boundaries this close to the end of a chunk are unreliable.
_LOOKAHEAD_CHARS = 4


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, without special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Null ids and
    duplicate rows are preserved, and other columns are not read. Single-chunk texts need no merging
    and are not shuffled.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    is_long = length("text") > chunk_chars
    splitter = regex.compile(vocabulary.pattern)
    # Pre-tokenise single-chunk texts in the encoding UDF to save one Python worker per task.
    start = lit(0).alias("start")
    lengths = lit(None).cast("array<int>").alias("lengths")
    single_chunk = array(struct(start, "text", lengths)).alias("chunks")
    short_docs = texts.filter(~is_long).select(
        "key", single_chunk, lit(1).alias("copies")
    )

    # Each match captures a chunk plus its overlap in a lookahead, then consumes only the chunk.
    chunk_pattern = (
        f"(?s)(?=(.{{1,{chunk_chars + overlap_chars}}}+)).{{1,{chunk_chars}}}+"
    )
    long_docs = (
        texts.filter(is_long)
        .select(
            "key", posexplode_outer(regexp_extract_all("text", lit(chunk_pattern), 1))
        )
        .groupBy(
            "key", (col("pos") * chunk_chars).alias("start"), col("col").alias("text")
        )
        .agg(count("*").alias("copies"))
        .withColumn("lengths", _pre_tokenise_column(col("text"), splitter))
        .select("key", "copies", struct("start", "text", "lengths").alias("chunk"))
        .groupBy("key")
        .agg(collect_list("chunk").alias("chunks"), F.max("copies").alias("copies"))
    )
    ids = _token_ids(col("chunks"), splitter, PreTokenEncoder(vocabulary)).alias("ids")
    encoded = short_docs.unionByName(long_docs).select(
        col("key.id").alias(id_col), ids, "copies"
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return encoded.withColumn("copies", exploded_copies).drop("copies")


def decode_token_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or any id is null or unknown.

    The result is binary because a slice of a token sequence may start or end mid-character.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())

    @arrow_udf("binary")
    def join_tokens(sequences: pa.Array) -> pa.Array:
        flat_ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        decoded = tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(build_list_array(lengths, decoded), b"")
        return pc.if_else(sequences.is_valid(), joined, None)

    return join_tokens(ids)


def merge_chunks(
    chunks: Sequence[tuple[int, str, np.ndarray]], splitter: regex.Pattern
) -> tuple[str, np.ndarray]:
    """Merge ``(start, text, lengths)`` chunks into the full text and its pre-token lengths.

    If a pre-token extends past the overlap, adjacent chunks share no boundary. The text is then
    rescanned from the last confirmed boundary until it aligns with a boundary in a later chunk.
    """
    prefixes = (
        text[: next_start - start]
        for (start, text, _), (next_start, *_) in pairwise(chunks)
    )
    full_text = "".join([*prefixes, chunks[-1][1]])
    boundaries, position = [[0]], 0
    for start, text, lengths in chunks:
        candidates = start + lengths_to_offsets(lengths)
        end = start + len(text)
        if end < len(full_text):
            candidates = candidates[candidates <= end - _LOOKAHEAD_CHARS]
        while (merge_idx := np.searchsorted(candidates, position)) < len(candidates):
            if candidates[merge_idx] == position:
                boundaries.append(candidates[merge_idx + 1 :])
                position = int(candidates[-1])
                break
            position = splitter.match(full_text, position).end()
            boundaries.append([position])
    return full_text, np.diff(np.concatenate(boundaries))


def _get_pre_token_lengths(text: str, splitter: regex.Pattern) -> np.ndarray:
    return np.fromiter(map(len, splitter.findall(text, concurrent=False)), np.int32)


def _pre_tokenise_column(text: Column, splitter: regex.Pattern) -> Column:
    @arrow_udf("array<int>")
    def pre_tokenise(texts: pa.Array) -> pa.Array:
        lengths = [_get_pre_token_lengths(text.as_py(), splitter) for text in texts]
        return pa.array(lengths, pa.list_(pa.int32()))

    return pre_tokenise(text)


def _token_ids(
    chunks: Column, splitter: regex.Pattern, encoder: PreTokenEncoder
) -> Column:
    def unpack_chunk(chunk: pa.StructScalar) -> tuple[int, str, np.ndarray]:
        text = chunk["text"].as_py()
        precomputed = chunk["lengths"].values
        lengths = (
            _get_pre_token_lengths(text, splitter)
            if precomputed is None
            else precomputed.to_numpy()
        )
        return chunk["start"].as_py(), text, lengths

    def merge_document_chunks(document: pa.ListScalar) -> tuple[str, np.ndarray]:
        return merge_chunks(sorted(map(unpack_chunk, document)), splitter)

    @arrow_udf("array<int>")
    def merge_and_encode(documents: pa.Array) -> pa.Array:
        texts, lengths = zip(*map(merge_document_chunks, documents))
        ids = encoder.encode(_pieces("".join(texts), np.concatenate(lengths)))
        doc_offsets = lengths_to_offsets(
            np.array([len(doc_lengths) for doc_lengths in lengths])
        )
        return pa.ListArray.from_arrays(ids.offsets.take(doc_offsets), ids.values)

    return merge_and_encode(chunks)


def _pieces(text: str, lengths: np.ndarray) -> pa.BinaryArray:
    """Split text into UTF-8 byte strings, with ``lengths`` measured in code points."""
    data = text.encode()
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    char_offsets = lengths_to_offsets(lengths)
    char_indices = continuations - np.arange(len(continuations)) - 1
    byte_offsets = (char_offsets + np.searchsorted(char_indices, char_offsets)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
