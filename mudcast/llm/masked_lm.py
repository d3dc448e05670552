"""Score documents by masked pseudo-likelihood under a language model trained on the corpus itself.

A window network predicts each token from its left and right context. Its softmax is over classes of words with
similar contexts, and a word's probability within its class comes from corpus counts. Documents are assigned to
training rounds and replicas by hash and processed in hash order. Replicas are averaged after every round using
fixed-point arithmetic, so the model depends only on the corpus, not on its partitioning or the cluster.

Only the network is bounded in size. The full word counts stay in a DataFrame that is joined to the documents.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_divide,
)

from mudcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_first_indices,
    segment_sums,
    flatten_text_bytes,
)
from mudcast.llm.frames import (
    DOC_KEY_COLUMNS,
    ColumnDict,
    add_doc_keys,
    coalesce_batches,
    map_batch_iterator,
    map_text_batches,
    scratch,
    share,
    split_batches,
    materialize,
    join_on_doc_key,
    unnest_with_results,
)
from mudcast.llm.window_network import WindowNetwork
from mudcast.llm.words import LOWER_CASE_TABLE, TokenizedTexts

# Out-of-vocabulary words are hashed by their last two bytes into this many suffix tokens.
NUM_SUFFIX_BUCKETS = 1 << 10
# Words are clustered by their co-occurrence counts with this many of the most frequent tokens.
NUM_CONTEXT_TOKENS = 48
WORDS_PER_COUNT_BATCH = 1 << 22
VALUES_PER_ROW = 1 << 14
NUM_REDUCE_GROUPS = 8
# Approximate upper bound on the tokens a replica trains on per round.
TOKENS_PER_REPLICA = 1 << 20
MIN_REPLICAS = 4
# Fixed-point scale for summing weight deltas, each weighted by its token count.
FIXED_POINT_SCALE = 1 << 10
# Logarithms are summed in fixed point so that summation order cannot change a score.
LOG_LIKELIHOOD_SCALE = 1 << 24

# The concatenated tokens of a batch of texts, and the token count of each text.
TokenBatch = tuple[np.ndarray, np.ndarray]


def _hash_words_with_suffix(words: TokenizedTexts) -> np.ndarray:
    """Hash each word, storing its suffix bucket in the low bits."""
    suffix_hash = (
        words.data[words.ends - 2].astype(np.int64) * 37 + words.data[words.ends - 1]
    )
    return words.hashes().view(np.int64) & -NUM_SUFFIX_BUCKETS | suffix_hash & (
        NUM_SUFFIX_BUCKETS - 1
    )


class Vocabulary(NamedTuple):
    """The network's tokens: the most frequent words, followed by one token per suffix bucket.

    A token's probability is split into ``kinds`` equal shares. An in-vocabulary word holds its token's only share.
    An out-of-vocabulary word holds one share of its suffix token per occurrence in the corpus.
    """

    keys: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        """Map word hashes to token ids."""
        vocab_indices = find_first_indices(keys, self.keys)
        return np.where(
            vocab_indices >= 0,
            vocab_indices,
            len(self.keys) + (keys & (NUM_SUFFIX_BUCKETS - 1)),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids packed into bytes."""
        words = TokenizedTexts(texts, LOWER_CASE_TABLE)
        return to_binary_array(
            self.tokens(_hash_words_with_suffix(words)).astype(
                np.min_scalar_type(len(self.counts))
            ),
            words.offsets,
        )

    def decode(self, encoded: pa.Array) -> TokenBatch:
        (data, offsets), dtype = flatten_text_bytes(encoded), np.min_scalar_type(
            len(self.counts)
        )
        return data.view(dtype).astype(np.int64), np.diff(offsets) // dtype.itemsize


class MaskedModel(NamedTuple):
    """A vocabulary, the network that predicts its classes, and a DataFrame of each word's ``key`` and ``count``."""

    vocabulary: Vocabulary
    network: WindowNetwork
    words: DataFrame | None

    def for_tasks(self) -> "MaskedModel":
        """Return a bounded-size copy without the word counts, suitable for broadcasting."""
        return self._replace(words=None)

    def log_shares(self) -> np.ndarray:
        """Return the within-class log-probability of a single share of each token."""
        counts = self.vocabulary.counts
        classes = self.network.classes
        return np.log(
            counts / np.bincount(classes, counts)[classes] / self.vocabulary.kinds
        )

    def score_shares(self, texts: pa.Array) -> ColumnDict:
        """Return each text's token count, log-likelihood at one share per word, and out-of-vocabulary word counts."""
        words = TokenizedTexts(texts, LOWER_CASE_TABLE)
        keys = _hash_words_with_suffix(words)
        tokens = self.vocabulary.tokens(keys)
        counts = words.counts
        log_probs = (
            self.network.log_chances(self.network.contexts(tokens, counts), tokens)
            + self.log_shares()[tokens]
        )
        is_oov = tokens >= len(self.vocabulary.keys)
        encoded_keys = pa.array(keys[is_oov]).dictionary_encode()
        text_word_pairs, pair_counts = np.unique_counts(
            (sizes_to_segment_ids(counts)[is_oov] << 32)
            + encoded_keys.indices.to_numpy()
        )
        oov_words = to_struct_array(
            key=encoded_keys.dictionary.take(text_word_pairs & 0xFFFFFFFF),
            times=pair_counts,
        )
        return {
            "n_tokens": counts,
            "at_one_share": segment_sums(log_probs, sizes_to_offsets(counts)),
            "rare": to_list_array(
                oov_words, np.bincount(text_word_pairs >> 32, minlength=len(counts))
            ),
        }


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        key_batches = (
            _hash_words_with_suffix(TokenizedTexts(batch["text"], LOWER_CASE_TABLE))
            for batch in split_batches(batches)
        )
        for coalesced in coalesce_batches(
            (pa.record_batch({"key": keys}) for keys in key_batches),
            WORDS_PER_COUNT_BATCH,
        ):
            yield dict(
                zip(("key", "count"), np.unique_counts(coalesced["key"].to_numpy()))
            )

    return materialize(
        map_batch_iterator(texts, count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(word_counts: DataFrame, size: int) -> Vocabulary:
    top_words = (
        word_counts.where("count > 1")
        .orderBy(desc("count"), "key")
        .limit(size)
        .toArrow()
    )
    suffix_counts = (
        word_counts.groupBy(pmod("key", lit(NUM_SUFFIX_BUCKETS)))
        .agg(F.sum("count"))
        .toArrow()
    )
    keys, counts, suffixes, totals = (
        column.to_numpy() for column in (*top_words.columns, *suffix_counts.columns)
    )
    # Add-one smoothing reserves probability for an unseen word in each suffix bucket.
    oov_counts = (
        np.bincount(suffixes, totals, NUM_SUFFIX_BUCKETS)
        - np.bincount(keys % NUM_SUFFIX_BUCKETS, counts, NUM_SUFFIX_BUCKETS)
        + 1
    )
    return Vocabulary(
        keys, np.append(counts, oov_counts), np.append(np.ones(len(keys)), oov_counts)
    )


def _tree_sum(
    texts: DataFrame,
    vocabulary: Vocabulary,
    partition_fn: Callable[[Iterator[TokenBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the per-partition integer vectors from ``partition_fn`` exactly, using a two-level tree aggregation."""
    schema = "start long, values binary"

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        vector = partition_fn(
            vocabulary.decode(batch["tokens"])
            for batch in split_batches(batches, "tokens")
        ).astype(np.int64)
        starts = [
            start
            for start in range(0, size, VALUES_PER_ROW)
            if vector[start : start + VALUES_PER_ROW].any()
        ]
        yield {
            "start": starts,
            "values": [
                vector[start : start + VALUES_PER_ROW].tobytes() for start in starts
            ],
        }

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    values.as_buffer(), np.int64
                )
        return sums

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        sums = sum_chunks(batches)
        yield {
            "start": list(sums),
            "values": [values.tobytes() for values in sums.values()],
        }

    chunks = map_batch_iterator(texts.select("tokens"), emit_chunks, schema).withColumn(
        "lane", spark_partition_id() % NUM_REDUCE_GROUPS
    )
    partial_sums = map_batch_iterator(
        chunks.repartition("start", "lane"), reduce_partition, schema
    )
    total = np.zeros(size)
    for start, values in sum_chunks(
        map_batch_iterator(partial_sums.repartition("start"), reduce_partition, schema)
        .toArrow()
        .to_batches()
    ).items():
        total[start : start + len(values)] = values
    return total


def _cluster_tokens(
    texts: DataFrame, vocabulary: Vocabulary, num_classes: int
) -> np.ndarray:
    """Cluster tokens by their frequent neighbours, using k-means on the square roots of co-occurrence proportions."""
    by_frequency = np.argsort(-vocabulary.counts, kind="stable")
    frequency_rank = np.argsort(by_frequency)
    shape = (len(by_frequency), NUM_CONTEXT_TOKENS)

    def count_cooccurrences(batches: Iterator[TokenBatch]) -> np.ndarray:
        cooccurrences = np.zeros(shape).ravel()
        for tokens, counts in batches:
            same_text = np.diff(sizes_to_segment_ids(counts)) == 0
            for token, context_rank in (tokens[1:], frequency_rank[tokens[:-1]]), (
                tokens[:-1],
                frequency_rank[tokens[1:]],
            ):
                np.add.at(
                    cooccurrences,
                    (token * NUM_CONTEXT_TOKENS + context_rank)[
                        same_text & (context_rank < NUM_CONTEXT_TOKENS)
                    ],
                    1.0,
                )
        return cooccurrences

    cooccurrences = _tree_sum(
        texts, vocabulary, count_cooccurrences, shape[0] * shape[1]
    ).reshape(shape)
    row_totals = cooccurrences.sum(axis=1, keepdims=True)
    points = np.sqrt(cooccurrences / row_totals.clip(min=1))
    centroids = points[by_frequency[:num_classes]]
    for _ in range(8):
        classes = (points @ centroids.T).argmax(axis=1)
        centroids = np.stack(
            [
                np.bincount(classes, column, num_classes)
                for column in (points * row_totals).T
            ],
            axis=1,
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-9)
    return np.unique_inverse(classes).inverse_indices


def _train_round(
    texts: DataFrame, model: MaskedModel, num_replicas: int, seed: int
) -> None:
    """Update the weights in place by the mean of the replicas' deltas, weighted by their token counts."""
    broadcast_network = share(texts.sparkSession, model.network)

    def train_replica(batches: Iterator[TokenBatch]) -> np.ndarray:
        network = broadcast_network.value
        replica = network.replica(seed)
        for tokens, counts in batches:
            replica.learn(network.contexts(tokens, counts), tokens)
        return np.rint(
            np.append(replica.weights - network.weights, 1)
            * replica.tokens
            * FIXED_POINT_SCALE
        )

    partitioned = texts.repartitionById(
        num_replicas, pmod(F.hash("version"), lit(num_replicas))
    )
    total = _tree_sum(
        partitioned.sortWithinPartitions("version"),
        model.vocabulary,
        train_replica,
        len(model.network.weights) + 1,
    )
    model.network.weights += total[:-1] / max(total[-1], 1)
    broadcast_network.destroy()


def fit_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 30_000,
    classes: int = 48,
    radius: int = 3,
    embedding: int = 8,
    hidden: int = 32,
    epochs: int = 1,
    rounds: int = 6,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> MaskedModel:
    """Train on every token of every row for ``epochs`` epochs, each split into ``rounds`` rounds.

    Texts are split on ASCII whitespace with A-Z lowercased, and each token is predicted from ``radius`` tokens on
    either side. The size parameters bound the network: words outside the ``vocabulary_size`` most frequent are
    represented by their suffix, but every word keeps its own count. Row order and partitioning do not affect the weights.
    """
    if min(vocabulary_size, classes, radius, embedding, hidden, rounds) < 1:
        raise ValueError(
            "the sizes of the model and the number of rounds must be positive"
        )
    texts = add_doc_keys(docs, id_col, text_col).select("version", "text")
    word_counts = _count_words(texts.select("text"))
    vocabulary = _build_vocabulary(word_counts, vocabulary_size)
    num_replicas = max(
        math.ceil(vocabulary.counts.sum() / rounds / TOKENS_PER_REPLICA), MIN_REPLICAS
    )

    def encode_batch(batch: pa.RecordBatch) -> ColumnDict:
        return {"version": batch["version"], "tokens": vocabulary.encode(batch["text"])}

    tokens = map_text_batches(texts, encode_batch, "version long, tokens binary")
    with scratch(
        tokens.withColumn("round", pmod("version", lit(rounds))), "round"
    ) as encoded:
        token_classes = _cluster_tokens(encoded, vocabulary, classes)
        network = WindowNetwork(
            vocabulary.counts, token_classes, radius, embedding, hidden, seed
        )
        model = MaskedModel(vocabulary, network, word_counts)
        for round_index in range(epochs * rounds):
            _train_round(
                encoded.where(col("round") == round_index % rounds),
                model,
                num_replicas,
                seed + round_index,
            )
    return model


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, their summed conditional ``log_likelihood`` in nats, and the per-token ``perplexity``.

    A text with no words has a log-likelihood of zero and a null perplexity. Identical texts get identical scores.
    Words not seen in the training corpus are treated as having occurred once.
    """
    broadcast_model = share(docs.sparkSession, model.for_tasks())

    def score_batch(batch: pa.RecordBatch) -> ColumnDict:
        return {
            "doc": batch["doc"],
            "version": batch["version"],
            **broadcast_model.value.score_shares(batch["text"]),
        }

    schema = "doc long, version long, n_tokens long, at_one_share double, rare array<struct<key: long, times: long>>"
    base_scores = map_text_batches(
        add_doc_keys(docs, id_col, text_col).drop("row"), score_batch, schema
    )
    base_scores = materialize(
        base_scores.withColumn("serial", monotonically_increasing_id())
    )
    # Words that occur once can be skipped: they hold a single share and would add log(1) = 0.
    scaled_log_count = (
        F.round(log("count") * LOG_LIKELIHOOD_SCALE).cast("long").alias("steps")
    )
    repeated_words = model.words.where("count > 1").select("key", scaled_log_count)
    matched_words = base_scores.select("serial", inline("rare")).join(
        repeated_words.hint("shuffle_hash"), "key"
    )
    adjustments = matched_words.groupBy("serial").agg(
        (F.sum(col("times") * col("steps")) / LOG_LIKELIHOOD_SCALE).alias("gain")
    )
    log_likelihood = (col("at_one_share") + coalesce("gain", lit(0))).alias(
        "log_likelihood"
    )
    totals = (
        base_scores.join(adjustments, "serial", "left")
        .select(*DOC_KEY_COLUMNS, "n_tokens", log_likelihood)
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    scored = join_on_doc_key(docs, materialize(totals), id_col, text_col)
    perplexity = exp(-try_divide("log_likelihood", "n_tokens"))
    return unnest_with_results(
        scored, "n_tokens", "log_likelihood", perplexity=perplexity
    )
