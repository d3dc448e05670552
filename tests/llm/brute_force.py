"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def sliding_windows(items, size):
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def mask_to_spans(mask):
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def build_match_mask(items, size, is_match):
    mask = [False] * len(items)
    for start, window in enumerate(sliding_windows(items, size)):
        if is_match(window):
            mask[start : start + size] = [True] * size
    return mask


def drop_masked(items, mask):
    return [item for item, is_masked in zip(items, mask) if not is_masked]


def compute_contamination(docs, benchmark, size):
    """Yield each document's ID, word count, matched spans and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := plain_words_of(text):
            for ngram in sliding_windows(words, min(size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = plain_words_of(text)
        mask = [
            any(flags)
            for flags in zip(
                *(
                    build_match_mask(words, size, item_ids_by_ngram.__contains__)
                    for size in ngram_sizes
                )
            )
        ]
        matched_ids = {
            item_id
            for size in ngram_sizes
            for ngram in sliding_windows(words, size)
            for item_id in item_ids_by_ngram.get(ngram, ())
        }
        yield doc_id, len(words), mask_to_spans(mask), sorted(
            map(str, matched_ids - {None})
        )


def repeated_bytes(docs, size):
    """Yield each document's ID, byte count, removed spans and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        window for _, data in encoded_docs for window in sliding_windows(data, size)
    )
    for doc_id, data in encoded_docs:
        mask = build_match_mask(data, size, lambda window: window_counts[window] > 1)
        yield doc_id, len(data), mask_to_spans(mask), bytes(drop_masked(data, mask))


def remove_duplicate_passages(docs, size):
    """Yield each document's ID, word count, removed spans and remaining words."""
    ranked_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, words_of(text))
        for doc_id, text in docs
    ]
    min_rank_by_ngram = {}
    for _, rank, words in ranked_docs:
        for ngram in sliding_windows(words, size):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for doc_id, rank, words in ranked_docs:
        mask = build_match_mask(
            words, size, lambda ngram, rank=rank: min_rank_by_ngram[ngram] < rank
        )
        yield doc_id, len(words), mask_to_spans(mask), drop_masked(words, mask)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def compute_near_duplicates(docs, shingle_size, threshold):
    """Return each document's ID, shingle count, component and whether it is kept. IDs must be unique."""
    shingles = {}
    doc_ids_by_shingle = defaultdict(list)
    min_jaccard = Fraction(str(threshold))
    for doc_id, text in docs:
        words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingles[doc_id] = (
            set(sliding_windows(words, min(shingle_size, len(words))))
            if words
            else set()
        )
        for shingle in shingles[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, doc_ids_by_shingle.values()))
        for pair in combinations(ids, 2)
    }
    components = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in candidate_pairs
            if len(shingles[a] & shingles[b])
            >= min_jaccard * len(shingles[a] | shingles[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in docs
    ]


def top_inner_products(queries, candidates, k):
    """Yield the query ID, rank, candidate ID and inner product of each query's top k candidates."""
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def find_nearest_examples(docs, labels, query_texts, k, max_boost=100, z=3):
    """Yield the IDs and cosine similarities of the k nearest labelled ``docs`` per query. Documents must be distinct."""
    doc_freq = Counter(word for _, text in docs for word in set(plain_words_of(text)))
    examples = {
        doc_id: set(plain_words_of(text)) for doc_id, text in docs if doc_id in labels
    }
    labelled_doc_freq = Counter(word for words in examples.values() for word in words)
    toxic_doc_freq = Counter(
        word for doc_id, words in examples.items() for word in words if labels[doc_id]
    )
    base_rate = sum(labels[doc_id] for doc_id in examples) / len(examples)

    def compute_boosted_idf(word):
        n = labelled_doc_freq[word] or 1
        toxic_rate = toxic_doc_freq[word] / (labelled_doc_freq[word] or 1)
        wilson_lower_bound = (
            toxic_rate
            + z * z / 2 / n
            - z * math.sqrt(toxic_rate * (1 - toxic_rate) / n + (z / 2 / n) ** 2)
        ) / (1 + z * z / n)
        boost = (
            1
            + (max_boost - 1)
            * max((wilson_lower_bound - base_rate) / (1 - base_rate), 0) ** 2
        )
        return boost * (1 + math.log((1 + len(docs)) / (1 + doc_freq[word])))

    def compute_tfidf_vector(text):
        weights = {
            word: (1 + math.log(n)) * compute_boosted_idf(word)
            for word, n in Counter(plain_words_of(text)).items()
        }
        return {
            word: value / math.hypot(*weights.values())
            for word, value in weights.items()
        }

    example_vectors = {
        doc_id: compute_tfidf_vector(text) for doc_id, text in docs if doc_id in labels
    }
    for query in map(compute_tfidf_vector, query_texts):
        similarities = {
            id_: sum(query[w] * vector[w] for w in query.keys() & vector.keys())
            for id_, vector in example_vectors.items()
        }
        ranked_ids = sorted(
            similarities, key=lambda doc_id: (-round(similarities[doc_id], 12), doc_id)
        )
        yield [
            (doc_id, similarities[doc_id])
            for doc_id in ranked_ids[:k]
            if similarities[doc_id]
        ]
