from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logferry.llm import toxicity
from logferry.llm.corpus import clean_labels
from logferry.llm.recurrent import forward, init_weights
from logferry.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from logferry.llm.toxicity_inputs import Windows
from logferry.llm.words import tokenize_alphanumeric
from tests.llm.corpora import (
    TOXIC_WORDS,
    bag,
    make_documents_df,
    make_toxic_text,
    make_labels_df,
    make_edge_case_rows,
    random_words,
)


def make_labelled_text(n: int) -> str:
    return (
        make_toxic_text(n, 20 + n % 150)
        if n % 5 == 0
        else " ".join(random_words(n, 20 + n % 150, 400))
    )


@pytest.fixture(scope="module")
def training(spark) -> tuple:
    docs_df = make_documents_df(
        spark, [(n, make_labelled_text(n)) for n in range(400)] + make_edge_case_rows()
    )
    edge_case_labels = [
        (9001, 1),
        (9002, 0),
        (9003, 1),
        (9004, 0),
        (9004, 0),
        (9005, None),
        (None, 1),
    ]
    return docs_df, make_labels_df(
        spark, "toxic", [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training) -> ToxicityModel:
    return fit_toxicity_model(*training)


def test_classifies_held_out_texts_correctly(spark, model):
    held_out_df = make_documents_df(
        spark, [(n, make_labelled_text(n)) for n in range(400, 700)]
    )
    scores_df = score_toxicity(held_out_df, model)
    assert all(
        (row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scores_df.collect()
    )


def test_detects_toxic_span_anywhere_in_long_text(model):
    words = random_words("long", 20_000, 400)
    texts = [
        " ".join([*words[:n], *TOXIC_WORDS, *words[n:]])
        for n in (0, 47, 62, 9_999, 20_000)
    ]
    *toxic_scores, clean_score = model.score(pa.array([*texts, " ".join(words)]))
    assert min(toxic_scores) > 0.9 and clean_score < 0.1


def test_batch_scores_match_individual_scores(model):
    texts = [make_labelled_text(n) for n in range(500, 520)] + ["", None, "a", "?!"]
    individual_scores = [
        model.score(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.score(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-5)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(either, model):
    docs_df = make_documents_df(
        either,
        [
            *make_edge_case_rows(),
            (9005, make_toxic_text(1, 30)),
            (None, make_toxic_text(2, 30)),
        ],
    )
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (9001, 9002, 9003)} == {0}
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and bag(
        filtered_df, "doc_id", "text"
    ) == Counter(make_edge_case_rows())
    assert score_toxicity(make_documents_df(either, []), model).collect() == []


def test_training_sample_respects_size_limit(training):
    docs_df, labels_df = training
    sample = toxicity._sample_labelled_texts(
        docs_df, clean_labels(labels_df, "toxic"), 48_000, seed=0
    )
    assert 44_000 < len("".join(sample["text"].to_pylist())) <= 48_000


@pytest.mark.parametrize(
    ("given", "score"), [([], 0), ([(9004, 0)], 0), ([(9004, 1)], 1)]
)
def test_score_is_constant_when_a_class_is_missing(spark, given, score):
    model = fit_toxicity_model(
        make_documents_df(spark, make_edge_case_rows()),
        make_labels_df(spark, "toxic", given),
    )
    assert model.score(pa.array(["some words", ""])).tolist() == [score, 0]


def test_windows_overlap_and_cover_every_word():
    lengths = [0, 1, 63, 64, 65, 112, 113, 500]
    words = tokenize_alphanumeric(pa.array(["w " * n for n in lengths]))
    windows = Windows.over(words)
    assert np.bincount(windows.rows).tolist() == [0, 1, 1, 1, 2, 2, 3, 11]
    positions, is_word = windows.read(np.arange(sum(lengths)), slice(None))
    assert set(positions[is_word]) == set(range(sum(lengths)))
    assert (positions >= words.bounds[windows.rows]).all()
    assert (positions < words.bounds[windows.rows + 1]).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    output_grad = rng.normal(size=4)
    is_word = np.arange(5)[:, None] < np.array([5, 1, 3, 5])
    weight_grads, input_grad = forward(weights, inputs, is_word, learning=True)[1](
        output_grad
    )

    for values, grad in [
        (inputs, input_grad),
        *((w, weight_grads[name]) for name, w in weights.items()),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(forward(weights, inputs, is_word)[0] @ output_grad)
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
