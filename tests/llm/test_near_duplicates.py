"""Near-duplicate groups must match those from a brute-force comparison of all pairs."""

import pytest

from mudcast.llm import near_duplicates
from mudcast.llm.components import connected_components
from mudcast.llm.near_duplicates import group_near_duplicates
from tests.llm import brute_force
from tests.llm.texts import replace_random_words, normalise_row_order, generate_text


@pytest.fixture
def families(pick):
    """Return a dense cluster near the threshold, a chain of edits, shared boilerplate and texts too short to shingle."""
    base = generate_text(pick, 150)
    chain = [generate_text(pick, 100)]
    boilerplate = generate_text(pick, 60)
    for _ in range(25):
        chain.append(replace_random_words(pick, chain[-1], 2))
    cluster = [replace_random_words(pick, base, pick.randrange(8)) for _ in range(250)]
    texts = [
        *cluster,
        *(replace_random_words(pick, text, 3) for text in cluster[:60]),
        *chain,
    ]
    texts += [base[:-n_chars] for n_chars in range(1, 200, 9)]
    texts += [
        f"{boilerplate} {generate_text(pick, pick.randrange(12))}" for _ in range(60)
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "One two",
        "one\tTWO",
        "one",
        "É",
        "é",
        (long_text := generate_text(pick, 200_000)),
        long_text + " x",
    ]
    return list(zip(pick.sample(range(-900, 900), len(texts)), texts))


@pytest.mark.parametrize(("width", "similarity"), [(3, 0.85), (5, 0.8)])
def test_groups_match_brute_force(frame, families, monkeypatch, width, similarity):
    monkeypatch.setattr(near_duplicates, "NODES_PER_PART", 10 * width)
    actual = group_near_duplicates(frame(families), width, similarity).drop("text")
    assert normalise_row_order(actual) == normalise_row_order(
        brute_force.compute_near_duplicates(families, width, similarity)
    )


def test_long_templated_texts_avoid_all_pairs_comparison_without_missing_duplicates(
    frame, pick, monkeypatch
):
    template = generate_text(pick, 3000, 10**6).split()
    candidate_dfs = []
    original_confirmed = near_duplicates._confirmed

    def fill_template():
        return " ".join(
            f"s{pick.randrange(20)}" if i % 19 == 9 else word
            for i, word in enumerate(template)
        )

    texts = [fill_template() for _ in range(1000)]
    texts += [replace_random_words(pick, text, 80) for text in texts[:20]]
    left, right = (
        set(zip(words, words[1:], words[2:])) for words in map(str.split, texts[:2])
    )
    assert len(left & right) / len(left | right) == pytest.approx(0.74, abs=0.01)
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda *args: candidate_dfs.append(args[0]) or original_confirmed(*args),
    )
    groups = dict(
        group_near_duplicates(frame(list(enumerate(texts))), 3, 0.85)[
            "doc_id", "component_id"
        ].collect()
    )
    assert groups == {doc_id: doc_id % 1000 for doc_id in range(1020)}
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 0.01 * 499_500


def test_finds_dense_cluster_duplicates_without_sorted_neighbour_candidates(
    frame, families, monkeypatch
):
    docs = [(doc_id, text) for doc_id, text in families if len(text or "") < 10_000]
    monkeypatch.setattr(near_duplicates, "_neighbours", lambda *_: iter(()))
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_PART", 20_000)
    actual = group_near_duplicates(frame(docs), 3, 0.85, region_size=1).drop("text")
    assert normalise_row_order(actual) == normalise_row_order(
        brute_force.compute_near_duplicates(docs, 3, 0.85)
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(frame):
    def letters(start, end):
        return " ".join("abcdefghijklmnopqrstuvwxyz"[start:end])

    docs = [
        (2, letters(0, 20)),
        (2, letters(0, 20)),
        (3, letters(0, 17)),
        (1, letters(4, 20)),
        (None, letters(0, 20)),
    ]
    actual = group_near_duplicates(
        frame([*docs, (None, "z"), (3, "y")]), 1, 0.85, repeats=False
    ).drop("text")
    expected = [
        (2, 20, 2, True),
        (3, 17, 2, False),
        (1, 16, 1, True),
        (None, 20, 2, False),
        (None, 1, None, True),
    ]
    assert normalise_row_order(actual) == normalise_row_order(
        [*expected, (3, 1, 3, True)]
    )


def test_connected_components_converge_across_tasks(frame, pick):
    path = pick.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 500)),
        (600, 601),
        (601, 600),
        (7, 7),
    ]
    pick.shuffle(edges)
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(frame(edges, "a long, b long"), edges_per_task=150)
    assert normalise_row_order(actual) == normalise_row_order(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
