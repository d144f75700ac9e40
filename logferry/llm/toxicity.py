"""A toxicity classifier: a bidirectional GRU with attention pooling, trained in numpy.

The network scores overlapping windows of a text and takes the maximum, so a short toxic passage
isn't diluted in a long document. Each word has character-level features (the mean embedding of its
byte trigrams and the evidence of its stems) and word-level features (its embedding and its own
evidence). *Evidence* is the log-count ratio of a *unit* (a word or stem) between toxic and clean
training texts (Wang and Manning, 2012). It lets a small network learn from few labels.

Labels apply to whole texts, so training alternates between selecting each text's highest-scoring
window and fitting the network to those windows (multiple-instance learning).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.corpus import (
    KEY_SCHEMA,
    doc_key,
    select_keyed_texts,
    text,
    clean_labels,
    exclude_documents,
)
from logferry.llm.prefix_sums import prefix_sums
from logferry.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid
from logferry.llm.toxicity_inputs import TRIGRAM_BITS, Spelling, Windows, lookup_indices
from logferry.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    tokenize_alphanumeric,
    hash_ngrams,
    split_batches_by_bytes,
)
from logferry.operators.joins import join_lookup
from logferry.sources.scratch import materialize

_EMBEDDING_DIM = 6
_MAX_EMBEDDED_WORDS = 2**13
_MIN_TEXTS_TO_EMBED = 8
_EMBEDDING_DROPOUT = 0.3
_EMBEDDING_DECAY = 0.98  # Per-step weight decay. Without it, the embeddings overfit.
_PRIOR_TEXTS = (
    6  # Pseudo-count for smoothing evidence, split between the classes by base rate.
)
_TRAINING_WINDOWS, _SCORING_WINDOWS = 128, 1024


@dataclass(frozen=True)
class ToxicityModel:
    """The network `weights`, the hashes of the `embedded` words, and the `evidence` of each unit.

    If there was no usable training data, `weights` is empty and texts with words score `fallback`.
    """

    weights: Weights
    embedded: np.ndarray
    units: np.ndarray
    evidence: np.ndarray
    fallback: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows."""
        words = tokenize_alphanumeric(texts)
        if not self.weights or not len(words.codes):
            return (words.counts > 0) * self.fallback
        spelling = Spelling.of(words.vocabulary)
        windows = Windows.over(words)
        inputs = _build_word_inputs(
            self.weights,
            lookup_indices(self.embedded, spelling.units[0]),
            (spelling.trigrams, np.diff(spelling.bounds)),
            _select_strongest_evidence(
                self.evidence[lookup_indices(self.units, spelling.units)]
            ),
        )
        scores = np.zeros(len(texts))
        logits = _compute_window_logits(self.weights, inputs, words.codes, windows)
        np.maximum.at(scores, windows.rows, sigmoid(logits.astype(float)))
        return scores


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 12 * 2**20,
    n_units: int = 8,
    n_rounds: int = 3,
    steps_per_round: int = 80,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` (0 or 1, by `doc_id`) on a hash-based sample of texts.

    The sample contains at most `sample_bytes` of text, with a third of that budget reserved for
    toxic texts. Texts larger than a sixteenth of their class's budget are skipped. Null and
    conflicting labels are ignored. If only one class remains, the model assigns it to every text
    with words. If no labels remain, every text scores 0.
    """
    sample = _sample_labelled_texts(
        docs, clean_labels(labels, "toxic"), sample_bytes, seed
    )
    if sample.num_rows:
        sample = sample.take(
            _deduplicate_by_minhash(
                tokenize_alphanumeric(sample["text"].combine_chunks())
            )
        )
    is_toxic = sample["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel({}, *np.zeros((3, 0)), fallback=float(is_toxic.any()))
    trainer = _Trainer(
        tokenize_alphanumeric(sample["text"].combine_chunks()), is_toxic, n_units, seed
    )
    # Arrow would otherwise retain the memory used for tokenization until the process exits.
    pa.default_memory_pool().release_unused()
    return trainer.run(n_rounds, steps_per_round)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, the toxicity `score` (0 to 1) of its whole text, and its `key`.

    Null texts and texts without words score 0. Duplicate rows and rows with a null id each produce
    an output row. Other columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                {"key": batch["key"], "score": model.score(batch["text"])}
            )

    scored = select_keyed_texts(docs).mapInArrow(
        score_batches, f"{KEY_SCHEMA}, score double"
    )
    return scored.select("key.doc_id", "score", "key")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below the threshold, unchanged."""
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(F.col("score") >= threshold)
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, n_bytes: int, seed: int
) -> pa.Table:
    doc_sizes = docs.select(doc_key(), F.octet_length(text()).alias("size")).filter(
        "size > 0"
    )
    labelled = join_lookup(
        doc_sizes.withColumn("doc_id", F.col("key.doc_id")), labels, "doc_id"
    )
    budget = n_bytes * (2 - F.col("label")) / 3
    # Skip oversized texts, which would leave too little of the budget for others.
    eligible = materialize(
        labelled.filter(F.col("size") <= budget / 16).distinct(), "labelled"
    )
    sample_hash = F.xxhash64(F.lit(seed), "key")
    cumulative = prefix_sums(eligible, ["label"], [sample_hash, "key"], ahead="size")
    sampled_keys = cumulative.filter(F.col("ahead") + F.col("size") <= budget).select(
        "key", "label"
    )
    texts = join_lookup(
        docs.select(doc_key(), text()), materialize(sampled_keys, "sample"), "key"
    )
    return (
        texts.select(sample_hash.alias("lot"), "label", "text")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )


def _deduplicate_by_minhash(words: TokenizedTexts) -> np.ndarray:
    """Return the first row index per MinHash value, so duplicates don't inflate word evidence."""
    first_row_by_minhash = {}
    for row, hashes in enumerate(np.split(words.hashes(), words.bounds[1:-1])):
        if len(hashes):
            first_row_by_minhash.setdefault(
                hash_ngrams(hashes, min(len(hashes), 4)).min(), row
            )
    return np.array(list(first_row_by_minhash.values()), np.int64)


def _select_strongest_evidence(evidence: np.ndarray) -> np.ndarray:
    """Reduce per-unit evidence to each word's own evidence and the maximum over its stems."""
    return np.stack([evidence[0], evidence[1:].max(axis=0)], axis=1)


def _build_word_inputs(
    weights: Weights,
    embedding_rows: np.ndarray,
    word_trigrams: tuple[np.ndarray, np.ndarray],
    evidence: np.ndarray,
) -> np.ndarray:
    """Concatenate each word's embedding, mean trigram embedding and evidence into an input vector."""
    trigrams, counts = word_trigrams
    trigram_sums = np.add.reduceat(
        weights["trigrams"].take(trigrams, axis=0), counts_to_offsets(counts)[:-1]
    )
    features = (
        weights["words"][embedding_rows],
        trigram_sums / counts[:, None],
        evidence,
    )
    return np.concatenate(features, axis=1, dtype=np.float32)


def _build_window_inputs(
    inputs: np.ndarray, codes: np.ndarray, is_word: np.ndarray
) -> np.ndarray:
    """Gather word inputs into a (step, input, window) array, with zeros at padded positions."""
    gathered = inputs.take(codes, axis=0)
    gathered[~is_word] = 0
    return gathered.mT


def _compute_window_logits(
    weights: Weights, inputs: np.ndarray, codes: np.ndarray, windows: Windows
) -> np.ndarray:
    logits = []
    for start in range(0, len(windows.rows), _SCORING_WINDOWS):
        window_codes, is_word = windows.read(
            codes, slice(start, start + _SCORING_WINDOWS)
        )
        logits.append(
            forward(
                weights, _build_window_inputs(inputs, window_codes, is_word), is_word
            )[0]
        )
    return np.concatenate(logits)


class _Trainer:
    """Fits the network to a sample of labelled texts."""

    def __init__(
        self, words: TokenizedTexts, is_toxic: np.ndarray, n_units: int, seed: int
    ) -> None:
        self.is_toxic = is_toxic
        self.random = np.random.default_rng(seed)
        self.spelling = Spelling.of(words.vocabulary)
        self.windows = Windows.over(words)
        self.n_words = len(words.vocabulary)

        self.units, unit_codes = np.unique(self.spelling.units, return_inverse=True)
        clean_counts, toxic_counts = self._texts_per_unit(words, unit_codes)
        self.evidence = self._evidence(clean_counts, toxic_counts)
        # Train on leave-one-out evidence to avoid target leakage. Each word therefore has two
        # entries: one for clean texts and one for toxic texts.
        leave_one_out = self._evidence(clean_counts - 1, toxic_counts), self._evidence(
            clean_counts, toxic_counts - 1
        )
        self.seen_evidence = np.concatenate(
            [
                _select_strongest_evidence(evidence[unit_codes])
                for evidence in leave_one_out
            ]
        )
        self.codes = words.codes + np.repeat(is_toxic, words.counts) * np.int32(
            self.n_words
        )

        doc_freqs = (clean_counts + toxic_counts)[unit_codes[0]]
        frequent_words = np.argsort(-doc_freqs, kind="stable")[:_MAX_EMBEDDED_WORDS]
        frequent_words = frequent_words[
            doc_freqs[frequent_words] >= _MIN_TEXTS_TO_EMBED
        ]
        self.embedded = np.unique(
            np.append(self.spelling.units[0, frequent_words], np.uint64(0))
        )
        self.embedding_rows = lookup_indices(self.embedded, self.spelling.units[0])

        self.weights = init_weights(2 * _EMBEDDING_DIM + 2, n_units, self.random)
        for name, n_rows in (
            ("words", len(self.embedded)),
            ("trigrams", 2**TRIGRAM_BITS),
        ):
            self.weights[name] = np.zeros((n_rows, _EMBEDDING_DIM), np.float32)

    def run(self, n_rounds: int, steps_per_round: int) -> ToxicityModel:
        optimizer = Adam(self.weights)
        samples_per_weight = _TRAINING_WINDOWS // 8
        clean_windows = np.flatnonzero(~self.is_toxic[self.windows.rows])
        learning_rates = np.linspace(0.04, 0.002, n_rounds * steps_per_round).reshape(
            n_rounds, -1
        )
        for round_index, round_rates in enumerate(learning_rates.tolist()):
            top_windows = self._worst_windows(
                self._logits() if round_index else self._summed_evidence()
            )
            pools_by_weight = {
                2: top_windows[self.is_toxic],
                5: top_windows[~self.is_toxic],
                1: clean_windows,
            }
            for learning_rate in round_rates:
                samples = [
                    self.random.choice(pool, weight * samples_per_weight)
                    for weight, pool in pools_by_weight.items()
                ]
                optimizer.step(self._slopes(np.concatenate(samples)), learning_rate)
                self.weights["words"] *= _EMBEDDING_DECAY
                self.weights["trigrams"] *= _EMBEDDING_DECAY
        has_evidence = self.evidence > 0
        units, evidence = (
            np.insert(x[has_evidence], 0, 0) for x in (self.units, self.evidence)
        )
        return ToxicityModel(self.weights, self.embedded, units, evidence)

    def _texts_per_unit(
        self, words: TokenizedTexts, unit_codes: np.ndarray
    ) -> np.ndarray:
        """Return each unit's document frequency in clean texts and in toxic texts."""
        counts = np.zeros((2, len(self.units)), np.int32)
        for is_toxic, codes in zip(
            self.is_toxic, np.split(words.codes, words.bounds[1:-1])
        ):
            counts[
                int(is_toxic), unit_codes[:, codes]
            ] += 1  # Repeated indices increment only once.
        return counts * (self.units > 0)

    def _evidence(
        self, clean_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> np.ndarray:
        """Return each unit's smoothed log-odds ratio of toxic to clean, clipped below at 0."""
        base_rate = self.is_toxic.mean()
        log_toxic = np.log1p(
            np.maximum(toxic_counts - 1, 0) / (_PRIOR_TEXTS * base_rate)
        )
        log_clean = np.log1p(
            np.maximum(clean_counts, 0) / (_PRIOR_TEXTS * (1 - base_rate))
        )
        return np.maximum(log_toxic - log_clean, 0).astype(np.float32)

    def _inputs(
        self, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Return the input vectors for `codes`, and the embedding rows and trigrams they use."""
        word_ids = codes % self.n_words
        embedding_rows = self.embedding_rows[word_ids]
        word_trigrams = self.spelling.of_words(word_ids)
        return (
            _build_word_inputs(
                self.weights, embedding_rows, word_trigrams, self.seen_evidence[codes]
            ),
            embedding_rows,
            word_trigrams,
        )

    def _summed_evidence(self) -> np.ndarray:
        word_scores = (self.seen_evidence**2).sum(axis=1, dtype=float)
        cumulative = np.append(0, np.cumsum(word_scores[self.codes]))
        return (
            cumulative[self.windows.starts + self.windows.lengths]
            - cumulative[self.windows.starts]
        )

    def _logits(self) -> np.ndarray:
        code_batches = np.array_split(
            np.arange(2 * self.n_words), self.n_words // 2**14 + 1
        )
        inputs = np.concatenate([self._inputs(codes)[0] for codes in code_batches])
        return _compute_window_logits(self.weights, inputs, self.codes, self.windows)

    def _worst_windows(self, scores: np.ndarray) -> np.ndarray:
        last_window_indices = np.cumsum(np.bincount(self.windows.rows)) - 1
        return np.lexsort((scores, self.windows.rows))[last_window_indices]

    def _slopes(self, window_indices: np.ndarray) -> Weights:
        """Compute the gradients of the mean logistic loss over the given windows."""
        window_codes, is_word = self.windows.read(self.codes, window_indices)
        codes, inverse = np.unique(window_codes, return_inverse=True)
        inputs, embedding_rows, (trigrams, counts) = self._inputs(codes)
        dim = _EMBEDDING_DIM
        dropout_mask = (self.random.random((len(codes), 1)) > _EMBEDDING_DROPOUT) / (
            1 - _EMBEDDING_DROPOUT
        )
        inputs[:, : 2 * dim] *= dropout_mask

        logits, backward = forward(
            self.weights, _build_window_inputs(inputs, inverse, is_word), is_word, True
        )
        errors = sigmoid(logits) - self.is_toxic[self.windows.rows[window_indices]]
        weight_grads, input_grads = backward(errors / len(window_indices))
        word_grads = (
            _sum_by_group(inverse[is_word], input_grads.mT[is_word], len(codes))
            * dropout_mask
        )
        trigram_grads = np.repeat(
            word_grads[:, dim : 2 * dim] / counts[:, None], counts, axis=0
        )
        return weight_grads | {
            "words": _sum_by_group(
                embedding_rows, word_grads[:, :dim], len(self.embedded)
            ),
            "trigrams": _sum_by_group(trigrams, trigram_grads, 2**TRIGRAM_BITS),
        }


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = [np.bincount(group_ids, column, n_groups) for column in values.T]
    return np.stack(sums, axis=1, dtype=np.float32)
