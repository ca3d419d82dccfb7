"""Toxicity classifier using multiple-instance learning with noisy-OR pooling (Viola et al., 2005).

A document is toxic if any of its sentences is, but only documents have labels. Each sentence gets a
logistic score from its terms, the document score is ``1 - prod(1 - sentence score)``, and the term
weights are fitted to the document labels. The sentence scores then locate the toxic spans. A term
is a word or its stem, so the model generalises to unseen word forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, lit, log, when

from reconkit.llm.arrays import (
    limit_arrow_batch_size,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
)
from reconkit.llm.columns import text_or_empty
from reconkit.llm.slabs import TextBuffer, SpanHasher, runs, iter_text_buffers
from reconkit.llm.training import Adam, sample_labelled_documents, sigmoid

THRESHOLD = 0.3

_STEM_BYTES = (5, 7)
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_G_STATISTIC = 10.83
_MIN_ODDS_RATIO = 3
# The logit of a sentence with no known terms. It is fixed low enough that a document with a
# million such sentences still scores as non-toxic.
BASE_LOGIT = -16.0
_L1_PENALTY = 0.15
_LEARNING_RATE = 0.5

_IS_SENTENCE_END_BYTE = bytes(byte in b".!?\n" for byte in range(256))
_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64(), "text": pa.string()}
)
_PREDICTION_SCHEMA = "score double, offending array<struct<start int, end int, score double, text string>>"


@dataclass(frozen=True)
class Sentences:
    """Sentences from a batch of texts, each with its source row index (``rows``) and byte range.

    ``terms`` lists their terms in sentence order, and ``holders`` gives each term's sentence index.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    holders: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected terms, and each term's weight in the sentence logit."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Add each row's ``score`` from 0 to 1 and its ``offending`` sentences, without a shuffle.

        Sentences scoring at least ``threshold`` are listed. If only the document reaches it, the
        top-scoring sentence is listed. Each has a ``score``, a ``text``, and a ``start`` and an
        exclusive ``end`` as zero-based code point offsets. Existing ``score`` and ``offending``
        columns are overwritten. Null, empty or blank text scores 0. Texts are never truncated, and
        identical texts get identical scores.
        """
        limit_arrow_batch_size(docs.sparkSession)
        vocabulary = self.vocabulary
        weights = self.weights

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = SpanHasher()
            for texts in batches:
                sentences = extract_sentences(texts, vocabulary, hasher)
                weight_sums = np.bincount(
                    sentences.holders, weights[sentences.terms], len(sentences.rows)
                )
                logits = BASE_LOGIT + weight_sums
                scores = noisy_or(logits, sentences.rows, len(texts))
                offending = _collect_toxic_sentences(
                    texts, sentences, sigmoid(logits), scores, threshold
                )
                fields = [pa.array(scores), offending]
                yield pa.StructArray.from_arrays(fields, ["score", "offending"])

        prediction = predict(text_or_empty(text_col))
        return docs.withColumns(
            {"score": prediction["score"], "offending": prediction["offending"]}
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 25_000,
    max_bytes: int = 128 << 20,
    max_terms: int = 20_000,
    steps: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample from ``sample_labelled_documents``, where label 1 means toxic.

    Spark counts the sample's terms and selects the ``max_terms`` most associated with toxic
    documents. Only occurrences of those terms are collected to the driver for training. Unless the
    sample contains both toxic and clean documents, the model classifies no text as toxic.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = sample_labelled_documents(
        docs, labels, label_col, max_examples, max_bytes, id_col, text_col
    )
    vocabulary = _select_candidate_terms(sample, max_terms)

    @arrow_udf("terms array<int>, opens_sentence array<byte>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for texts in batches:
            sentences = extract_sentences(texts, vocabulary, hasher)
            term_counts = np.bincount(
                sentences.rows[sentences.holders], minlength=len(texts)
            )
            start_flags = (np.diff(sentences.holders, prepend=-1) > 0).view(np.int8)
            fields = [
                build_list_array(term_counts, arr)
                for arr in (sentences.terms.astype(np.int32), start_flags)
            ]
            yield pa.StructArray.from_arrays(fields, ["terms", "opens_sentence"])

    examples = sample.select("draw", "label", extract_features("text").alias("places"))
    examples = examples.select("draw", "label", "places.*").toArrow().sort_by("draw")
    term_counts, terms = flatten_list_array(examples["terms"])
    _, start_flags = flatten_list_array(examples["opens_sentence"])
    bag_ids = np.repeat(np.arange(len(term_counts)), term_counts)[start_flags > 0]
    bag_labels = examples["label"].to_numpy()
    weights = train(
        terms, np.cumsum(start_flags) - 1, bag_ids, bag_labels, len(vocabulary), steps
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0])


def noisy_or(logits: np.ndarray, bag_ids: np.ndarray, num_bags: int) -> np.ndarray:
    """Return, for each bag, the probability that at least one of its instances is positive."""
    return np.abs(
        np.expm1(
            -np.bincount(bag_ids, np.logaddexp(0, logits), num_bags), dtype=np.float64
        )
    )


def train(
    terms: np.ndarray,
    sentence_ids: np.ndarray,
    bag_ids: np.ndarray,
    labels: np.ndarray,
    vocabulary_size: int,
    steps: int,
) -> np.ndarray:
    """Fit non-negative term weights that maximise the noisy-OR likelihood of the bag ``labels``.

    The first pass uses an L1 penalty, so a term is selected only if it explains toxic documents
    that no better term explains. The second pass refits the selected terms without the penalty, so
    a term that usually co-occurs with others still gets enough weight to count on its own.
    """
    weights = np.zeros(vocabulary_size)
    is_selected = np.ones(vocabulary_size, bool)
    for l1_penalty in (_L1_PENALTY, 0):
        optimiser = Adam({"terms": weights})
        for step in range(steps):
            logits = BASE_LOGIT + np.bincount(
                sentence_ids, weights[terms], len(bag_ids)
            )
            scores = noisy_or(logits, bag_ids, len(labels))
            d_logits = sigmoid(logits) * (1 - labels[bag_ids] / scores[bag_ids])
            gradients = (
                np.bincount(terms, d_logits[sentence_ids], vocabulary_size) + l1_penalty
            )
            optimiser.step(
                {"terms": gradients * is_selected}, _LEARNING_RATE * (1 - step / steps)
            )
            np.maximum(weights, 0, out=weights)
        is_selected = weights > 0
    return weights


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of terms significantly associated with toxic documents (G-test)."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            yield from count_terms(
                batch["text"], batch["label"].to_numpy(), hasher
            ).to_batches()

    num_docs, num_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    counts = (
        sample.mapInArrow(count_documents, "term long, documents long, toxic long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
    )
    doc_freq = col("documents")
    toxic_freq = col("toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(num_toxic - toxic_freq, num_docs - doc_freq)
        - _log_likelihood(lit(num_toxic), lit(num_docs))
    )
    num_clean = num_docs - num_toxic
    clean_freq = doc_freq - toxic_freq
    exceeds_min_ratio = (
        toxic_freq * num_clean > _MIN_ODDS_RATIO * clean_freq * num_toxic
    )
    candidates = (
        counts.filter(exceeds_min_ratio & (g_statistic > _MIN_G_STATISTIC))
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(candidates.toArrow()["term"].to_numpy())


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    outcome_counts = (successes, trials - successes)
    return sum(when(n > 0, n * log(n / trials)).otherwise(0) for n in outcome_counts)


def count_terms(texts: pa.Array, labels: np.ndarray, hasher: SpanHasher) -> pa.Table:
    """Count the ``documents`` that contain each ``term``, and how many of them are ``toxic``."""
    occurrences = []
    for buffer in iter_text_buffers(texts):
        sentences = _extract_buffer_sentences(buffer, hasher)
        occurrences.append(
            pa.table(
                {"term": sentences.terms, "row": sentences.rows[sentences.holders]}
            )
        )
    term_docs = (
        pa.concat_tables(occurrences)
        .group_by(["term", "row"], use_threads=False)
        .aggregate([])
    )
    term_docs = term_docs.append_column(
        "label", pa.array(labels[term_docs["row"].to_numpy()])
    )
    per_term = term_docs.group_by("term", use_threads=False)
    counts = per_term.aggregate([("row", "count"), ("label", "sum")])
    return counts.rename_columns({"row_count": "documents", "label_sum": "toxic"})


def extract_sentences(
    texts: pa.Array, vocabulary: np.ndarray, hasher: SpanHasher
) -> Sentences:
    """Split ``texts`` into sentences, keeping only known terms, as indexes into ``vocabulary``."""
    # Nearly all terms are out of vocabulary, so prefilter by hash prefix to avoid a binary search.
    is_known_prefix = np.zeros(1 << 20, bool)
    is_known_prefix[vocabulary >> 44] = True
    parts, sentence_offset = [], 0
    for buffer in iter_text_buffers(texts):
        sentences = _extract_buffer_sentences(buffer, hasher)
        candidates = np.flatnonzero(is_known_prefix[sentences.terms >> 44])
        indexes = np.searchsorted(vocabulary, sentences.terms[candidates])
        is_match = vocabulary.take(indexes, mode="clip") == sentences.terms[candidates]
        sentence_ids = sentence_offset + sentences.holders[candidates[is_match]]
        parts.append(
            (
                sentences.rows,
                sentences.starts,
                sentences.ends,
                indexes[is_match],
                sentence_ids,
            )
        )
        sentence_offset += len(sentences.rows)
    return Sentences(*map(np.concatenate, zip(*parts)))


def _extract_buffer_sentences(buffer: TextBuffer, hasher: SpanHasher) -> Sentences:
    """Split a buffer into sentences, each from a word to the next ``.``, ``!``, ``?`` or newline."""
    normalised = _normalise_utf8(buffer.data)
    starts, ends = runs(np.frombuffer(normalised.translate(_IS_WORD_BYTE), bool))
    terminators = np.flatnonzero(buffer.translated(_IS_SENTENCE_END_BYTE).view(bool))
    word_counts = np.diff(np.searchsorted(starts, terminators), prepend=0)
    terminators = terminators[word_counts > 0]
    word_counts = word_counts[word_counts > 0]
    sentence_starts = starts[lengths_to_offsets(word_counts)[:-1]]
    part = buffer.part_at(sentence_starts)
    shift = buffer.origins[part] - buffer.bounds[part]

    content = np.frombuffer(normalised, np.uint8)
    hasher.load(content)
    stems = [
        hasher.hashes(starts, np.minimum(ends, starts + size)) + size
        for size in _STEM_BYTES
    ]
    terms = np.column_stack([hasher.hashes(starts, ends), *stems]).view(np.int64)
    sentence_ids = np.repeat(np.arange(len(word_counts)), word_counts * terms.shape[1])
    sentence_ends = terminators + (content[terminators] != ord("\n"))
    return Sentences(
        buffer.rows[part],
        sentence_starts + shift,
        sentence_ends + shift,
        terms.ravel(),
        sentence_ids,
    )


def _normalise_utf8(data: bytes) -> bytes:
    """Lowercase Latin-1 letters and replace typographic marks with spaces, keeping byte offsets."""
    content = np.frombuffer(data.lower() + b"  ", np.uint8).copy()
    lead_offsets = np.flatnonzero(content >= 0xC2)
    codes = content[lead_offsets].astype(np.int32) << 8 | content[lead_offsets + 1]
    content[lead_offsets[(codes >= 0xC380) & (codes <= 0xC39E)] + 1] += 0x20
    # Covers the no-break space and Latin-1 symbols (2 bytes), and general punctuation (3 bytes).
    for is_mark, width in ((codes >> 8 == 0xC2, 2), (codes == 0xE280, 3)):
        content[lead_offsets[is_mark, None] + np.arange(width)] = ord(" ")
    return content[: len(data)].tobytes()


def _collect_toxic_sentences(
    texts: pa.Array,
    sentences: Sentences,
    sentence_scores: np.ndarray,
    doc_scores: np.ndarray,
    threshold: float,
) -> pa.Array:
    bounds = np.searchsorted(sentences.rows, np.arange(len(texts) + 1))
    toxic_spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero((doc_scores >= threshold) & (np.diff(bounds) > 0)):
        indexes = np.arange(bounds[row], bounds[row + 1])
        content = texts[row].as_buffer().to_pybytes()
        byte_offset = 0
        end = 0
        for i in indexes[
            sentence_scores[indexes] >= min(threshold, sentence_scores[indexes].max())
        ]:
            start = end + _count_code_points(content[byte_offset : sentences.starts[i]])
            byte_offset = sentences.ends[i]
            span_bytes = content[sentences.starts[i] : byte_offset]
            end = start + _count_code_points(span_bytes)
            toxic_spans[row].append(
                (start, end, sentence_scores[i], span_bytes.decode(errors="ignore"))
            )
    return pa.array(toxic_spans, pa.list_(_SENTENCE_TYPE))


def _count_code_points(utf8: bytes) -> int:
    return len(utf8.translate(None, bytes(range(0x80, 0xC0))))
