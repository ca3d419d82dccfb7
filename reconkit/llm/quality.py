"""Document quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages, labelled only at the bag level. Passage features are encoded,
pooled with gated attention and scored by a logistic output layer. All layers are trained jointly.
The features capture writing style rather than content, so one model works for any language with
whitespace-delimited words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reconkit.llm.arrays import (
    limit_arrow_batch_size,
    expand_ranges,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
)
from reconkit.llm.columns import text_or_empty
from reconkit.llm.slabs import TextBuffer, SpanHasher, runs, iter_text_buffers
from reconkit.llm.training import Adam, sample_labelled_documents, sigmoid

THRESHOLD = 0.3
PASSAGE_WORDS = 64

# ASCII character classes. Non-ASCII bytes count as lowercase; other control bytes go in the last.
_CHAR_CLASSES = (
    " \t\r\v\f",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"-()",
    "|/\\_~^`",
    "#$%&*+=@",
    "<>[]{}",
    "\x7f",
)
_CHAR_TO_CLASS = {
    ord(char): index for index, chars in enumerate(_CHAR_CLASSES) for char in chars
}
_BYTE_TO_CLASS = bytes(
    _CHAR_TO_CLASS.get(byte, 1 if byte >= 0x80 else len(_CHAR_CLASSES) - 1)
    for byte in range(256)
)
_IS_WORD_BYTE = bytes(chr(byte) not in string.whitespace for byte in range(256))
# Maps word length in bytes to a length class. Longer words are clipped to the last class.
_LENGTH_CLASSES = np.digitize(np.arange(32), [2, 3, 4, 6, 9, 14, 30])
_LENGTH_CLASS_COUNT = int(_LENGTH_CLASSES[-1]) + 1
_FEATURE_COUNT = 5 + 3 * len(_CHAR_CLASSES) + _LENGTH_CLASS_COUNT

_ENCODING_WIDTH = 32
_ATTENTION_WIDTH = 16
_BAGS_PER_STEP = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Bags:
    """Passage counts per document (``sizes``) and one feature row per passage (``measures``)."""

    sizes: np.ndarray
    measures: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)[:-1]

    def sum(self, per_passage: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_passage, self.firsts)

    def spread(self, per_bag: np.ndarray) -> np.ndarray:
        return np.repeat(per_bag, self.sizes, axis=0)


class GatedAttention:
    """A forward pass over a batch of bags, with activations retained for backpropagation."""

    def __init__(self, weights: dict[str, np.ndarray], bags: Bags):
        self.weights, self.bags = weights, bags
        self.inputs = (bags.measures - weights["centre"]) / weights["spread"]
        self.encoded = np.tanh(
            self.inputs @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        logits = (self.content * self.gate) @ weights["appeal"]
        exp_logits = np.exp(
            logits - bags.spread(np.maximum.reduceat(logits, bags.firsts))
        )
        self.attention = exp_logits / bags.spread(bags.sum(exp_logits))
        self.pooled = bags.sum(self.attention[:, None] * self.encoded)
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy between scores and document labels."""
        weights, bags = self.weights, self.bags
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = bags.spread(np.outer(d_logit, weights["output"]))
        d_attn_logit = self.attention * (
            d_pooled * (self.encoded - bags.spread(self.pooled))
        ).sum(1)
        d_gated = np.outer(d_attn_logit, weights["appeal"])
        d_content = d_gated * self.gate * (1 - self.content**2)
        d_gate = d_gated * self.content * self.gate * (1 - self.gate)
        d_encoded = (1 - self.encoded**2) * (
            self.attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "encoder": self.inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(0),
            "content": self.encoded.T @ d_content,
            "gate": self.encoded.T @ d_gate,
            "appeal": d_attn_logit @ (self.content * self.gate),
            "output": d_logit @ self.pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. Scoring takes a single pass over the texts, with no shuffle."""

    weights: dict[str, np.ndarray]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` between 0 and 1 and per-passage ``attention`` weights to each row.

        Existing columns with those names are replaced. Null, empty or blank text counts as one
        passage and scores 0. Texts are never truncated, and identical texts get the same score.
        """
        prediction = self._judgement(docs, text_col)
        return docs.withColumns(
            {"score": prediction["score"], "attention": prediction["attention"]}
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""
        return docs.filter(self._judgement(docs, text_col)["score"] >= threshold)

    def _judgement(self, docs: DataFrame, text_col: str) -> Column:
        limit_arrow_batch_size(docs.sparkSession)
        weights = self.weights

        @arrow_udf("score double, attention array<float>")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = SpanHasher()
            for texts in batches:
                bags = extract_passage_features(texts, hasher)
                network = GatedAttention(weights, bags)
                has_words = bags.sum(bags.measures[:, 0]) > 0
                attention = build_list_array(
                    bags.sizes, network.attention.astype(np.float32)
                )
                fields = [pa.array(network.scores * has_words), attention]
                yield pa.StructArray.from_arrays(fields, ["score", "attention"])

        return predict_quality(text_or_empty(text_col))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 12_000,
    max_bytes: int = 64 << 20,
    steps: int = 1200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on a sample from ``sample_labelled_documents``. Label 1 marks a good document.

    Features are extracted on the executors, so the texts are never collected to the driver. With
    no training examples, every text that contains words scores 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for texts in batches:
            bags = extract_passage_features(texts, hasher)
            yield build_list_array(bags.sizes * _FEATURE_COUNT, bags.measures.ravel())

    sample = sample_labelled_documents(
        docs, labels, label_col, max_examples, max_bytes, id_col, text_col
    )
    examples = sample.select(
        "draw", "label", extract_features("text").alias("measures")
    )
    examples = examples.toArrow().sort_by("draw")
    lengths, values = flatten_list_array(examples["measures"])
    bags = Bags(lengths // _FEATURE_COUNT, values.reshape(-1, _FEATURE_COUNT))
    return QualityModel(train(bags, examples["label"].to_numpy(), steps))


def train(bags: Bags, labels: np.ndarray, steps: int) -> dict[str, np.ndarray]:
    """Train the network with Adam on random mini-batches. Deterministic for the same input."""
    rng = np.random.default_rng(0)
    weights = _initialise_weights(bags.measures.shape[1], rng)
    if not len(labels):
        return weights
    weights["centre"] += bags.measures.mean(0)
    weights["spread"] += bags.measures.std(0)
    optimiser = Adam(weights)
    bag_offsets = bags.firsts
    for step in range(steps):
        batch = rng.choice(len(labels), min(len(labels), _BAGS_PER_STEP), replace=False)
        _, passages = expand_ranges(bag_offsets[batch], bags.sizes[batch])
        network = GatedAttention(
            weights, Bags(bags.sizes[batch], bags.measures[passages])
        )
        gradients = network.gradients(labels[batch])
        regularised = {
            name: grad + _WEIGHT_DECAY * weights[name]
            for name, grad in gradients.items()
        }
        optimiser.step(regularised, _LEARNING_RATE * (1 - step / steps))
    return weights


def _initialise_weights(
    num_features: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "centre": np.zeros(num_features),
        # A minimum scale stops features that were constant in training from exploding when scaled.
        "spread": np.full(num_features, 0.1),
        "encoder": init_layer(num_features, _ENCODING_WIDTH),
        "encoder_bias": np.zeros(_ENCODING_WIDTH),
        "content": init_layer(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": init_layer(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "appeal": np.zeros(_ATTENTION_WIDTH),
        "output": np.zeros(_ENCODING_WIDTH),
        "output_bias": np.zeros(1),
    }


def extract_passage_features(texts: pa.Array, hasher: SpanHasher) -> Bags:
    """Split texts evenly into passages of at most ``PASSAGE_WORDS`` words and extract features."""
    rows, features = zip(
        *(
            _extract_buffer_features(buffer, hasher)
            for buffer in iter_text_buffers(texts)
        )
    )
    return Bags(np.bincount(np.concatenate(rows)), np.concatenate(features))


def _extract_buffer_features(
    buffer: TextBuffer, hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row index and feature vector of each passage.

    Each feature is the square root of a ratio. They cover: word count relative to
    ``PASSAGE_WORDS``; repeated unigrams, bigrams and trigrams; consecutive repeated words;
    character classes of each word's first and last bytes; word lengths; and character classes of
    all bytes.
    """
    starts, ends = runs(buffer.translated(_IS_WORD_BYTE).view(bool))
    part_ids, word_offsets, byte_offsets = _split_passages(buffer, starts)
    num_passages = len(part_ids)
    word_counts = np.diff(word_offsets, append=len(starts))
    byte_counts = np.diff(byte_offsets, append=len(buffer.data))
    word_to_passage = np.repeat(np.arange(num_passages), word_counts)
    byte_to_passage = np.repeat(np.arange(num_passages), byte_counts)

    def count_classes(
        passage_ids: np.ndarray, classes: np.ndarray, num_classes: int
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * num_classes + classes, minlength=num_passages * num_classes
        ).reshape(num_passages, num_classes)

    hasher.load(np.frombuffer(buffer.data, np.uint8))

    def hash_ngrams(n: int) -> np.ndarray:
        """Return a key per n-gram within a passage: passage index (high 32 bits) and hash (low)."""
        first_words = np.flatnonzero(
            word_to_passage[n - 1 :] == word_to_passage[: len(word_to_passage) - n + 1]
        )
        hashes = hasher.hashes(starts[first_words], ends[first_words + n - 1])
        return word_to_passage[first_words] << 32 | (hashes >> 32).view(np.int64)

    def count_repeats(keys: np.ndarray) -> np.ndarray:
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages
        )

    byte_classes = buffer.translated(_BYTE_TO_CLASS)
    unigrams = hash_ngrams(1)
    word_features = [
        *(
            count_repeats(np.sort(keys))
            for keys in (unigrams, hash_ngrams(2), hash_ngrams(3))
        ),
        count_repeats(unigrams),
        count_classes(word_to_passage, byte_classes[starts], len(_CHAR_CLASSES)),
        count_classes(word_to_passage, byte_classes[ends - 1], len(_CHAR_CLASSES)),
        count_classes(
            word_to_passage,
            _LENGTH_CLASSES.take(ends - starts, mode="clip"),
            _LENGTH_CLASS_COUNT,
        ),
    ]
    ratios = [
        word_counts / PASSAGE_WORDS,
        np.column_stack(word_features) / np.maximum(word_counts, 1)[:, None],
        count_classes(byte_to_passage, byte_classes, len(_CHAR_CLASSES))
        / byte_counts[:, None],
    ]
    return buffer.rows[part_ids], np.sqrt(np.column_stack(ratios)).astype(np.float32)


def _split_passages(
    buffer: TextBuffer, word_starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each passage's part index, word offset and byte offset in the buffer."""
    word_bounds = np.searchsorted(word_starts, buffer.bounds)
    word_counts = np.diff(word_bounds)
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    part_ids, index_in_part = expand_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    word_offsets = (
        word_bounds[part_ids]
        + index_in_part * word_counts[part_ids] // passage_counts[part_ids]
    )
    byte_offsets = buffer.bounds[part_ids]
    byte_offsets[index_in_part > 0] = word_starts[word_offsets[index_in_part > 0]]
    return part_ids, word_offsets, byte_offsets
