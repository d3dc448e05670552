"""Test scoring of out-of-vocabulary words, which the network represents only by suffix. The words are synthetic."""

import math

import pytest

from mudcast.llm.masked_lm import fit_masked_model, score_pseudo_likelihood


def test_out_of_vocabulary_words_are_scored_by_their_own_frequency(frame):
    word_counts = {"plodding": 40, "wading": 5, "sliding": 2, "skidding": 1}
    corpus = [
        f"the {word} end" for word, count in word_counts.items() for _ in range(count)
    ]
    model = fit_masked_model(
        frame(list(enumerate(corpus))), vocabulary_size=2, rounds=1
    )
    texts = [f"the {word} end {word}" for word in (*word_counts, "xqzzng")]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    scored = score_pseudo_likelihood(frame(rows), model).collect()
    unseen_log_likelihood = next(
        row.log_likelihood for row in scored if row.text == texts[-1]
    )
    assert len(scored) == len(rows)
    for row in scored:
        assert row.log_likelihood - unseen_log_likelihood == pytest.approx(
            2 * math.log(word_counts.get(row.text.split()[1], 1)), abs=1e-4
        )
