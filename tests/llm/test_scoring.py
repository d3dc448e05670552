"""Evaluate the masked language model and toxicity model on held-out documents. Languages and insults are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mudcast.llm import queries
from mudcast.llm.masked_lm import fit_masked_model, score_pseudo_likelihood
from mudcast.llm.toxicity import fit_toxicity, score_toxicity
from mudcast.llm.window_network import WindowNetwork
from tests.llm import brute_force
from tests.llm.texts import replace_random_words, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumblewort", "grumblesnout", "grumbleguts", "snark", "blighter"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = WindowNetwork(
        np.ones(9), np.arange(9) % 4, radius=2, embedding=3, hidden=5, seed=0
    )
    network.weights, tokens = rng.normal(0, 0.5, len(network.weights)), rng.integers(
        9, size=30
    )
    contexts = network.contexts(tokens, np.array([1, 0, 29]))
    initial_weights = network.weights
    context_grads, *dense_grads = network.gradients(initial_weights, contexts, tokens)
    embedding_grads = np.zeros(network.shapes[0])
    np.add.at(embedding_grads, contexts.ravel(), context_grads)

    def compute_loss(delta):
        network.weights = initial_weights + delta
        return -network.log_chances(contexts, tokens).sum()

    numerical_grads = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(initial_weights))
    ]
    np.testing.assert_allclose(
        np.concatenate([grad.ravel() for grad in (embedding_grads, *dense_grads)]),
        numerical_grads,
        atol=1e-6,
    )
    assert contexts[:2].tolist() == [[9, 9, 9, 9], [9, 9, *tokens[2:4]]]


def test_language_model_learns_word_order_from_bidirectional_context(frame, pick):
    def generate_sentences(count):
        return " ".join(
            f"the n{(topic := pick.randrange(5))} likes o{topic} today"
            for _ in range(count)
        )

    model = fit_masked_model(
        frame(
            [(doc_id, generate_sentences(100)) for doc_id in range(600)]
            + [(None, None)]
        )
    )
    fluent_text = generate_sentences(40)
    texts = [
        fluent_text,
        " ".join(pick.sample(fluent_text.split(), 200)),
        fluent_text.upper(),
        generate_sentences(50_000),
        "",
        None,
    ]
    scored = sorted(
        score_pseudo_likelihood(frame(list(enumerate(texts))), model).collect()
    )
    assert (
        scored[0].perplexity < 2.5
        and scored[3].perplexity < 2.5
        and scored[1].perplexity > 20
    )
    assert scored[0].log_likelihood == pytest.approx(scored[2].log_likelihood, rel=1e-5)
    assert scored[0].perplexity == pytest.approx(
        math.exp(-scored[0].log_likelihood / 200)
    )
    assert scored[4][2:] == scored[5][2:] == (0, 0.0, None)

    tokens = np.arange(len(model.vocabulary.counts))
    log_probs = (
        model.network.log_chances(np.tile([0, 1, 2, 3, 4, 5], (len(tokens), 1)), tokens)
        + model.log_shares()
    )
    assert np.exp(log_probs) @ model.vocabulary.kinds == pytest.approx(1, abs=1e-5)


def test_language_model_is_partition_invariant_and_matches_per_token_scoring(
    frame, pick
):
    texts = [generate_text(pick, pick.randrange(60), 90) for _ in range(300)]
    docs_df = frame(list(enumerate(texts)))
    model, *other_models = (
        fit_masked_model(docs_df.repartition(num_partitions), 50, rounds=2)
        for num_partitions in (1, 4, 32)
    )
    assert all(
        (other.network.weights == model.network.weights).all() for other in other_models
    )

    word_counts = Counter(" ".join(texts).split())
    classes = model.network.classes
    token_ids = dict(
        zip(
            word_counts,
            model.vocabulary.decode(
                model.vocabulary.encode(pa.array(list(word_counts)))
            )[0],
        )
    )
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        model.network._parts(model.network.weights.astype(float))
    )

    def compute_log_likelihood(words):
        padded = [*3 * [len(classes)], *map(token_ids.get, words), *3 * [len(classes)]]
        total = 0.0
        for i, word in enumerate(words):
            context = embeddings[padded[i : i + 3] + padded[i + 4 : i + 7]].ravel()
            exp_logits = np.exp(
                np.tanh(context @ hidden_weights + hidden_bias) @ output_weights
                + output_bias
            )
            word_class = classes[token_ids[word]]
            total += math.log(
                exp_logits[word_class]
                / exp_logits.sum()
                * word_counts[word]
                / model.vocabulary.counts[classes == word_class].sum()
            )
        return total

    actual = [
        row.log_likelihood
        for row in sorted(
            score_pseudo_likelihood(docs_df.repartition(5), model).collect()
        )
    ]
    assert actual == pytest.approx(
        [compute_log_likelihood(text.split()) for text in texts], rel=1e-5
    )


def test_toxicity_is_accurate_calibrated_and_handles_edge_cases(frame, pick):
    def generate_document(is_toxic):
        num_insults = pick.randrange(2, 7) if is_toxic else pick.random() < 0.03
        return " ".join(
            [
                generate_text(pick, pick.randrange(20, 300), 800),
                *pick.choices(INSULTS, k=num_insults),
            ]
        )

    true_labels = np.array([pick.random() < 0.15 for _ in range(1500)])
    docs = [
        (doc_id, generate_document(is_toxic))
        for doc_id, is_toxic in enumerate(true_labels)
    ]
    edge_cases = [
        (1500, None),
        (1501, ""),
        (1502, generate_text(pick, 200_000, 800)),
        (1503, docs[0][1]),
        (1504, "GRUMBLEGUTS snark"),
    ]
    edge_cases += [
        (1505, " ".join([generate_text(pick, 200_000, 800), *100 * INSULTS]))
    ]
    labels = [(doc_id, int(true_labels[doc_id])) for doc_id in range(1000)] + [
        (None, 1),
        (1001, None),
        (9999, 1),
    ]
    model = fit_toxicity(
        frame([*docs, *edge_cases, docs[0]]),
        frame(2 * labels, LABEL_SCHEMA),
        max_examples=900,
    )
    scored = sorted(score_toxicity(frame(docs + edge_cases), model).collect())
    scores = np.array([row.score for row in scored])
    assert ((scores[1000:1500] >= 0.3) == true_labels[1000:]).mean() > 0.98
    assert abs(scores[1000:1500].mean() - true_labels[1000:].mean()) < 0.02
    assert (
        scores[1500] == scores[1501] < 0.05
        and scores[1502] < 0.05
        and scores[1503] == scores[0]
    )
    assert min(scores[1504:]) > 0.3 and scored[1500].evidence == []


def test_evidence_matches_brute_force_nearest_neighbours(frame, pick):
    texts = [
        generate_text(pick, pick.randrange(1, 80), 3000)
        + (n % 7 == 0) * f" {pick.choice(INSULTS)}"
        for n in range(400)
    ]
    docs = list(
        enumerate([*texts, *(f"tied{num_marks * '!'}" for num_marks in range(9))])
    )
    labels = {doc_id: int(doc_id % 7 == 0) for doc_id, _ in docs[100:]}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("mudcast.llm.toxicity.BLOCK_BYTES", 50_000)
        patch.setattr("mudcast.llm.toxicity.FIRST_CLEAN", 40)
        model = fit_toxicity(
            frame(docs),
            frame(list(labels.items()), LABEL_SCHEMA),
            k=4,
            wave_bytes=130_000,
        )
    assert (
        130_000 < model.blocks.agg(F.sum("bytes")).first()[0]
        and model.blocks.count() > 5
    )
    query_texts = [
        *texts[:110],
        "tied",
        "unseen words alone",
        f"{texts[0]} unseen Unseen",
    ]
    full_rows = sorted(
        score_toxicity(
            frame([*enumerate(query_texts), (0, query_texts[0])]), model
        ).collect()
    )[1:]
    for row, expected in zip(
        full_rows,
        brute_force.find_nearest_examples(docs, labels, query_texts, 4),
        strict=True,
    ):
        assert [(neighbour.doc_id, neighbour.toxic) for neighbour in row.evidence] == [
            (doc_id, labels[doc_id]) for doc_id, _ in expected
        ]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            [similarity for _, similarity in expected], abs=1e-6
        )
    partial_rows = sorted(
        score_toxicity(
            frame(list(enumerate(query_texts))), model, all_evidence=False
        ).collect()
    )
    assert [row.score for row in partial_rows] == [
        row.score for row in full_rows
    ] and None in (row.evidence for row in partial_rows)
    assert all(
        row.evidence in (None, full_row.evidence)
        for row, full_row in zip(partial_rows, full_rows)
    )


def test_learns_weak_insults_alongside_strong_ones_and_ignores_held_out_labels(
    spark, frame, pick, tmp_path
):
    strong_insults = " ".join(f"curse{i}" for i in range(12))
    weak_insults = INSULTS[2:]
    texts = [
        f"{generate_text(pick, 60, 800)} {strong_insults} {weak_insults[i % 3]}"
        for i in range(150)
    ]
    texts += [
        *(generate_text(pick, 60, 800) for _ in range(600)),
        " ".join(weak_insults),
        None,
    ]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(texts))
    ]
    results = []
    for flipped in False, True:
        labels = [
            (doc_id, int((doc_id < 150) != (flipped and held_out[doc_id])))
            for doc_id in range(750)
        ]
        frame(list(enumerate(texts))).write.parquet(
            f"{tmp_path}/{flipped}/documents.parquet"
        )
        frame(labels, LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        results.append(
            sorted(queries.toxicity_scores(spark, f"{tmp_path}/{flipped}").collect())
        )
    assert results[0] == results[1] and [row.held_out for row in results[0]] == held_out
    assert [row.predicted for row in results[0]] == [
        int(row.score >= 0.3) for row in results[0]
    ]
    assert [row.doc_id for row in results[0] if row.predicted] == [*range(150), 750]


def test_near_duplicates_of_long_toxic_text_do_not_mask_other_insults(frame, pick):
    long_toxic_text = " ".join(f"r{i}" for i in range(2500))
    texts = [replace_random_words(pick, long_toxic_text, 3) for _ in range(300)]
    texts += [
        generate_text(pick, 60, 800) + 3 * f" {insult}" for insult in 12 * INSULTS
    ]
    texts += [generate_text(pick, 60, 800) for _ in range(900)]
    labels = [(doc_id, int(doc_id < 360)) for doc_id in range(len(texts))]
    model = fit_toxicity(frame(list(enumerate(texts))), frame(labels, LABEL_SCHEMA))
    unseen_texts = [
        generate_text(pick, 60, 800),
        replace_random_words(pick, long_toxic_text, 3),
        *(generate_text(pick, 60, 800) + 3 * f" {word}" for word in INSULTS),
    ]
    clean_score, *toxic_scores = (
        row.score
        for row in sorted(
            score_toxicity(frame(list(enumerate(unseen_texts))), model).collect()
        )
    )
    assert min(toxic_scores) > 0.9 and clean_score < 0.05


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True)]
)
def test_single_class_or_empty_labels_give_constant_score(frame, labels, toxic):
    docs_df = frame([(1, "some words"), (2, None)])
    scores = {
        row.score
        for row in score_toxicity(
            docs_df, fit_toxicity(docs_df, frame(labels, LABEL_SCHEMA))
        ).collect()
    }
    assert len(scores) == 1 and (scores.pop() > 0.5) == toxic
