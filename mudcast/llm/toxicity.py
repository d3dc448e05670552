"""Score document toxicity with a k-nearest-neighbour vote over labelled examples, using TF-IDF cosine similarity.

Every word is a term. A few abusive words can make a long text toxic, so with plain TF-IDF its neighbours would only
share its topic and language. Terms associated with the toxic label are therefore boosted. Votes are calibrated on the
labelled examples using leave-one-out predictions.

All term weights are stored in a table. Examples are indexed in blocks of similar texts, which are broadcast in
size-bounded batches. The few document terms missing from a batch are joined to that table to compute the L2 norm.

Adding clean examples can only displace toxic ones from a text's neighbours. If a text has only clean neighbours among
the toxic examples plus a small clean sample, its toxic vote is zero and the search can stop early with the same score.
"""

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    octet_length,
    pmod,
    sort_array,
    sqrt,
    struct,
    tanh,
    transform,
    try_divide,
    when,
    xxhash64,
)

from mudcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    byte_sizes,
    list_sizes,
    sizes_to_segment_ids,
    find_first_indices,
)
from mudcast.llm.block_max import Block, SparseRows, block_max_top_k
from mudcast.llm.frames import (
    DOC_KEY_COLUMNS,
    ColumnDict,
    add_doc_keys,
    coalesce_batches,
    map_batch_iterator,
    map_text_batches,
    quoted,
    scratch,
    split_batches,
    materialize,
    compute_num_tasks,
    join_on_doc_key,
    unnest_with_results,
    anti_join_on_doc_key,
)
from mudcast.llm.waves import (
    SHARD_SCHEMA,
    ShardBatch,
    broadcast_shard_batches,
    pack_shard,
)
from mudcast.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from mudcast.operators.columns import union_all

# IDF multiplier for a term that, with high confidence, occurs only in toxic texts.
MAX_BOOST = 100
# Z-score for the Wilson lower bound on the fraction of a term's examples that are toxic.
WILSON_Z_SCORE = 3
# Added to every cosine distance so that an identical neighbour has a finite weight.
MIN_DISTANCE = 0.002
# Number and minimum boost of landmarks (the most boosted terms). Examples are grouped into blocks by their top landmark.
LANDMARKS, LANDMARK_BOOST = 1024, 2
# Approximate number of clean examples stored with the toxic examples in the first blocks.
FIRST_CLEAN = 1_000
# Target text size of a block, and the minimum size counted for each example.
BLOCK_BYTES, LEAST_BYTES = 4 << 20, 1 << 10
TERMS_PER_COUNT_BATCH = 1 << 21


def term_frequencies(texts: pa.Array) -> tuple[np.ndarray, SparseRows]:
    """Return the sorted unique term hashes and each text's log-scaled term frequencies, indexed into those hashes."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
    hashes, term_indices = np.unique_inverse(encoded.dictionary.to_numpy())
    keys, counts = np.unique_counts(
        (sizes_to_segment_ids(words.counts) << 32)
        + term_indices[encoded.indices.to_numpy()]
    )
    return hashes, SparseRows(
        np.bincount(keys >> 32, minlength=len(texts)),
        keys & 0xFFFFFFFF,
        1 + np.log(counts),
    )


class ToxicityModel(NamedTuple):
    """A fitted model: the term weight table, the index blocks, and the Platt scaling intercept and slope (``line``)."""

    terms: DataFrame
    unseen_weight: float
    blocks: DataFrame
    last_toxic_block: int
    k: int
    wave_bytes: int
    line: tuple[float, float] = (-math.inf, 0.0)


class _ExampleIndex:
    """An in-memory index of example blocks, with terms encoded as indices into a shared vocabulary."""

    def __init__(self, shards: list[tuple]):
        blocks, weights, toxic_ids = zip(
            *(
                (Block(*block), weights, toxic_ids)
                for *block, weights, toxic_ids in shards
            )
        )
        term_indices, self.vocabulary = pd.Index(
            np.concatenate([block.terms for block in blocks])
        ).factorize()
        terms = np.split(
            term_indices.astype(np.int32),
            np.cumsum([len(block.terms) for block in blocks]),
        )
        self.blocks = [
            block._replace(terms=block_terms)
            for block, block_terms in zip(blocks, terms)
        ]
        self.weights = np.zeros(len(self.vocabulary))
        self.toxic = np.concatenate(toxic_ids)
        self.weights[term_indices] = np.concatenate(weights)

    def search(self, batch: pa.RecordBatch, k: int) -> ColumnDict:
        """Return each text's top-k dot ``products``, in-vocabulary squared norm (``mass``) and ``unknown`` terms."""
        hashes, frequencies = term_frequencies(batch["text"])
        vocab_indices = self.vocabulary.get_indexer(hashes)
        known, unknown = frequencies.where(
            is_known := vocab_indices[frequencies.terms] >= 0
        ), frequencies.where(~is_known)
        vectors = SparseRows(
            known.sizes,
            vocab_indices[known.terms],
            known.weights * self.weights[vocab_indices[known.terms]],
        )
        row_indices, ids, dot_products = block_max_top_k(
            self.blocks, vectors, k, batch["floor"].to_numpy()
        )
        products = to_struct_array(
            product=dot_products, doc_id=ids, toxic=np.isin(ids, self.toxic)
        )
        return {
            "products": to_list_array(
                products, np.bincount(row_indices, minlength=len(batch))
            ),
            "mass": vectors.sums(vectors.weights**2),
            "unknown": to_list_array(
                to_struct_array(term=hashes[unknown.terms], frequency=unknown.weights),
                unknown.sizes,
            ),
        }


def _search_wave(df: DataFrame, shard_batch: ShardBatch, k: int) -> DataFrame:
    return map_text_batches(
        df,
        lambda batch: {
            **{name: batch[name] for name in DOC_KEY_COLUMNS},
            **shard_batch.assembled(_ExampleIndex).search(batch, k),
        },
        "doc long, version long, products array<struct<product: double, doc_id: long, toxic: boolean>>,"
        " mass double, unknown array<struct<term: long, frequency: double>>",
    )


def _screen_wave(df: DataFrame, shard_batch: ShardBatch, k: int) -> DataFrame:
    def select_candidates(batch: pa.RecordBatch) -> ColumnDict:
        products = shard_batch.assembled(_ExampleIndex).search(batch, k)["products"]
        neighbours = products.flatten()
        sizes = list_sizes(products)
        candidates = np.unique(
            sizes_to_segment_ids(sizes)[
                neighbours.field("toxic").to_numpy(zero_copy_only=False)
            ]
        )
        min_products = neighbours.field("product").to_numpy()[
            np.cumsum(sizes)[candidates] - 1
        ]
        return {
            **{
                name: batch[name].take(candidates)
                for name in (*DOC_KEY_COLUMNS, "text")
            },
            "floor": min_products * (sizes[candidates] == k),
        }

    return map_text_batches(
        df, select_candidates, "doc long, version long, text string, floor double"
    )


def _find_toxic_candidates(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return texts that may have a toxic neighbour, with a lower bound (``floor``) on their k-th largest dot product."""
    shard_batches = broadcast_shard_batches(
        model.blocks.where(col("shard") <= model.last_toxic_block), model.wave_bytes
    )
    return union_all(
        [
            df.limit(0),
            *(
                materialize(_screen_wave(df, shard_batch, model.k))
                for shard_batch in shard_batches
            ),
        ]
    )


def _find_nearest_examples(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the k nearest examples for each distinct document key."""
    results = []
    for shard_batch in broadcast_shard_batches(model.blocks, model.wave_bytes):
        matches = _search_wave(df, shard_batch, model.k)
        results.append(
            materialize(matches.drop("mass", "unknown") if results else matches)
        )
    if not results:
        empty_evidence = array().cast(
            "array<struct<doc_id: long, similarity: double, toxic: boolean>>"
        )
        return (
            df.select(DOC_KEY_COLUMNS).distinct().withColumn("evidence", empty_evidence)
        )
    unknown_terms = (
        results[0]
        .select(*DOC_KEY_COLUMNS, inline("unknown"))
        .join(model.terms, "term", "left")
    )
    squared_weight = (
        col("frequency") * coalesce("weight", lit(model.unseen_weight))
    ) ** 2
    # Use decimals so the sum is order-independent, and deduplicate so a repeated document counts once.
    squared_weights = unknown_terms.select(
        *DOC_KEY_COLUMNS, "term", squared_weight.cast("decimal(28, 9)").alias("rest")
    ).distinct()
    unknown_squared_norms = squared_weights.groupBy(DOC_KEY_COLUMNS).agg(
        F.sum("rest").cast("double").alias("rest")
    )
    grouped = union_all(
        [unknown_squared_norms, *(result.drop("unknown") for result in results)]
    ).groupBy(DOC_KEY_COLUMNS)
    totals = grouped.agg(
        array_distinct(flatten(collect_set("products"))).alias("products"),
        sqrt(F.max("mass") + coalesce(F.max("rest"), lit(0.0))).alias("norm"),
    )

    def to_sortable_neighbour(candidate: Column) -> Column:
        similarity = least(candidate["product"] / col("norm"), lit(1.0)).alias(
            "similarity"
        )
        neighbour = struct(
            candidate["doc_id"].alias("doc_id"),
            similarity,
            candidate["toxic"].alias("toxic"),
        )
        return struct(-candidate["product"], neighbour.alias("neighbour"))

    top_k = F.slice(
        sort_array(transform("products", to_sortable_neighbour)), 1, model.k
    )
    return totals.select(*DOC_KEY_COLUMNS, top_k["neighbour"].alias("evidence"))


def _neighbours(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str,
    text_col: str,
    all_evidence: bool,
) -> DataFrame:
    keyed_docs = add_doc_keys(docs, id_col, text_col).select(
        *DOC_KEY_COLUMNS, "text", lit(0.0).alias("floor")
    )
    return _find_nearest_examples(
        keyed_docs if all_evidence else _find_toxic_candidates(keyed_docs, model), model
    )


def _weighted_toxic_vote(evidence: Column) -> Column:
    """Return the toxic fraction of the neighbours, weighted by similarity / distance, or zero if there are none."""

    def sum_weights(neighbours: Column) -> Column:
        return aggregate(
            neighbours["similarity"],
            lit(0.0),
            lambda acc, s: acc + s / (1 - s + MIN_DISTANCE),
        )

    return coalesce(
        try_divide(
            sum_weights(F.filter(evidence, lambda neighbour: neighbour["toxic"])),
            sum_weights(evidence),
        ),
        lit(0),
    )


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope by Newton's method, with smoothed targets and a small ridge penalty."""
    num_toxic = labels.sum()
    target = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (len(labels) - num_toxic + 2)
    )
    design = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    ridge = 1e-3
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (probs * (1 - probs)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (probs - target) + ridge * coefficients
        )
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return tuple(coefficients.tolist())


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    return materialize(df.orderBy(xxhash64("doc"), "doc").limit(sample_size))


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labelled documents by hash, deduplicated by id and by text."""
    valid_labels = (
        labels.dropna()
        .groupBy("doc")
        .agg(F.max("label").alias("label"))
        .join(docs, "doc", "left_semi")
    )
    sampled = docs.join(broadcast(_sample_by_hash(valid_labels, max_examples)), "doc")
    texts = sampled.groupBy("doc", "label").agg(F.min("text").alias("text"))
    return texts.groupBy("text").agg(
        F.min("doc").alias("doc"), F.max("label").alias("label")
    )


def _document_frequencies(df: DataFrame, group: Column) -> DataFrame:
    """Count the ``documents`` containing each ``term``, per ``group``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for group_id in np.unique(batch["group"]):
            hashes, frequencies = term_frequencies(
                batch["text"].filter(batch["group"].to_numpy() == group_id)
            )
            counts = {
                "group": np.full(len(hashes), group_id),
                "term": hashes,
                "documents": np.bincount(frequencies.terms),
            }
            yield pa.record_batch(counts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for coalesced in coalesce_batches(
            chain.from_iterable(map(count_batch, split_batches(batches))),
            TERMS_PER_COUNT_BATCH,
        ):
            grouped = pa.table(coalesced).group_by(["group", "term"], use_threads=False)
            yield from grouped.aggregate([("documents", "sum")]).to_batches()

    partial_counts = map_batch_iterator(
        df.select("text", group.alias("group")),
        count_partition,
        "group long, term long, documents_sum long",
    )
    return partial_counts.groupBy("group", "term").agg(
        F.sum("documents_sum").alias("documents")
    )


def _assign_index_blocks(
    examples: DataFrame, terms: DataFrame, num_clean: int
) -> DataFrame:
    """Assign each example to a block (``shard``), grouping examples with the same top landmark and a similar length."""
    boosted = terms.where(col("boost") >= LANDMARK_BOOST).orderBy(desc("boost"), "term")
    landmarks = boosted.limit(LANDMARKS).toArrow()["term"].to_numpy()

    def compute_landmark_and_size(batch: pa.RecordBatch) -> ColumnDict:
        (hashes, frequencies), top_landmark = term_frequencies(batch["text"]), np.full(
            len(batch), LANDMARKS, np.int32
        )
        np.minimum.at(
            top_landmark,
            sizes_to_segment_ids(frequencies.sizes),
            (find_first_indices(hashes, landmarks) % (LANDMARKS + 1))[
                frequencies.terms
            ],
        )
        size = np.maximum(byte_sizes(batch["text"]), LEAST_BYTES)
        return {
            "doc": batch["doc"],
            "label": batch["label"],
            "landmark": top_landmark,
            "size": size,
        }

    in_first_tier = pmod(F.hash("doc"), lit(max(num_clean, 1))) < FIRST_CLEAN
    bucket_cols = {
        "tier": when(col("label") == 1, 1).when(in_first_tier, 0).otherwise(2),
        "landmark": col("landmark"),
        "length": floor(log2("size")),
    }
    bucketed = materialize(
        map_text_batches(
            examples,
            compute_landmark_and_size,
            "doc long, label int, landmark int, size long",
        ).withColumns(bucket_cols)
    )
    # The number of buckets is bounded by tiers x landmarks x powers of two.
    bucket_sizes = bucketed.groupBy(*bucket_cols).agg(F.sum("size").alias("room"))
    bucket_ends = broadcast(
        bucket_sizes.withColumn("end", F.sum("room").over(Window.orderBy(*bucket_cols)))
    )
    shard = floor((col("end") - 1 - pmod(xxhash64("doc"), "room")) / BLOCK_BYTES).alias(
        "shard"
    )
    return examples.join(
        broadcast(bucketed.join(bucket_ends, list(bucket_cols)).select("doc", shard)),
        "doc",
    )


def _class_counts(count: Column) -> list[Column]:
    sums = (F.sum(count * (col("label") == label).cast("int")) for label in (0, 1))
    return [
        coalesce(total, lit(0)).alias(name)
        for total, name in zip(sums, ("clean", "toxic"))
    ]


def _term_boost(base_rate: float) -> Column:
    """Return a term's boost, which grows from 1 as the Wilson lower bound of its toxic rate exceeds ``base_rate``."""
    total = col("clean") + col("toxic")
    toxic = col("toxic")
    z = WILSON_Z_SCORE
    lower_bound = (
        toxic + z**2 / 2 - z * sqrt(toxic * (total - toxic) / total + z**2 / 4)
    ) / (total + z**2)
    return (
        1
        + (MAX_BOOST - 1)
        * greatest(try_divide(lower_bound - base_rate, lit(1 - base_rate)), lit(0.0))
        ** 2
    )


def _build_index_block(examples: pa.Table, terms: pa.Table) -> pa.Table:
    (hashes, frequencies), ids = (
        term_frequencies(examples["text"].combine_chunks()),
        examples["doc"].to_numpy(),
    )

    def lookup_weights(term_hashes: np.ndarray) -> np.ndarray:
        return terms["weight"].to_numpy()[
            find_first_indices(term_hashes, terms["term"].combine_chunks())
        ]

    vectors = SparseRows(
        frequencies.sizes,
        hashes[frequencies.terms],
        frequencies.weights * lookup_weights(hashes)[frequencies.terms],
    )
    block = Block.of(ids, vectors.normalised())
    toxic_ids = ids[examples["label"].to_numpy() == 1]
    return pa.table(
        pack_shard(
            examples["shard"][0].as_py(),
            (*block, lookup_weights(block.terms), toxic_ids),
        )
    )


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, sample_size: int
) -> ToxicityModel:
    sampled = _sample_by_hash(examples.select("doc", "label"), sample_size)
    leave_one_out_model = model._replace(k=model.k + 1)
    neighbours = _neighbours(
        examples.join(sampled, "doc", "left_semi"),
        leave_one_out_model,
        "doc",
        "text",
        all_evidence=False,
    )
    other_neighbours = F.slice(
        F.filter("evidence", lambda neighbour: neighbour["doc_id"] != col("doc")),
        1,
        model.k,
    )
    votes = (
        sampled.join(neighbours, "doc", "left")
        .select(_weighted_toxic_vote(other_neighbours), "label", "doc")
        .toArrow()
        .sort_by("doc")
    )
    return model._replace(
        line=_fit_platt_scaling(votes[0].to_numpy(), votes["label"].to_numpy())
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    k: int = 10,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    calibration_examples: int = 5_000,
    wave_bytes: int = 40 << 20,
) -> ToxicityModel:
    """Index all terms of up to ``max_examples`` sampled labelled documents, computing IDF over all documents.

    Up to ``calibration_examples`` of them are used for Platt scaling. The index is broadcast ``wave_bytes`` at a time.
    Labels with a null id, a null value or no matching document are ignored. An id or text with several labels is toxic
    if any of them is. Duplicate texts become one example with the smallest id. If there are no toxic examples, every
    text scores zero.
    """
    keyed_docs = add_doc_keys(docs, id_col, text_col).select("doc", "text")
    typed_labels = labels.select(
        col(quoted(id_col)).cast("long"),
        col(quoted(label_col)).cast("boolean").cast("int"),
    )
    with scratch(
        _sample_labelled_examples(
            keyed_docs, typed_labels.toDF("doc", "label"), max_examples
        )
    ) as examples:
        num_clean, num_toxic, total_bytes = examples.agg(
            *_class_counts(lit(1)), F.sum(octet_length("text"))
        ).first()
        label_frequencies = _document_frequencies(
            examples, col("label")
        ).withColumnRenamed("group", "label")
        term_class_counts = label_frequencies.groupBy("term").agg(
            *_class_counts(col("documents"))
        )
        unseen_weight = 1 + math.log(1 + keyed_docs.count())
        boost = _term_boost(num_toxic / max(num_clean + num_toxic, 1)).alias("boost")
        weight = ((unseen_weight - log1p("documents")) * boost).alias("weight")
        term_counts = _document_frequencies(keyed_docs, lit(0)).join(
            term_class_counts, "term", "left"
        )
        terms = materialize(term_counts.select("term", weight, boost))
        num_tasks = compute_num_tasks(docs.sparkSession, total_bytes or 0, BLOCK_BYTES)
        examples = materialize(
            _assign_index_blocks(examples, terms, num_clean).repartitionById(
                num_tasks, col("shard").cast("int")
            )
        )
    terms = terms.drop("boost").hint("shuffle_hash")
    shard_terms = (
        _document_frequencies(examples, col("shard"))
        .withColumnRenamed("group", "shard")
        .join(terms, "term")
    )
    grouped_examples, grouped_terms = (
        df.repartition(num_tasks, "shard").groupBy("shard")
        for df in (examples, shard_terms)
    )
    blocks = materialize(
        grouped_examples.cogroup(grouped_terms).applyInArrow(
            _build_index_block, SHARD_SCHEMA
        )
    )
    last_toxic_block = (
        examples.where("label = 1").agg(F.max("shard")).first()[0] if num_toxic else -1
    )
    model = ToxicityModel(terms, unseen_weight, blocks, last_toxic_block, k, wave_bytes)
    return (
        _calibrate_model(model, examples, calibration_examples) if num_toxic else model
    )


def _toxicity_probability(model: ToxicityModel) -> Column:
    intercept, slope = model.line
    return (
        1 + tanh((intercept + slope * _weighted_toxic_vote(col("evidence"))) / 2)
    ) / 2


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    all_evidence: bool = True,
) -> DataFrame:
    """Add each text's toxicity probability as ``score`` and its k nearest examples as ``evidence``.

    The score depends only on the full text. Each neighbour has ``doc_id``, ``similarity`` and ``toxic`` fields, and
    neighbours are sorted by descending similarity, with ties broken by the smaller id. Examples that share no term with
    a text are never its neighbours, so an empty text has none and scores as if all were clean. ``all_evidence=False``
    gives the same scores much faster, but ``evidence`` may be null for a text with only clean neighbours.
    """
    joined = join_on_doc_key(
        docs,
        materialize(_neighbours(docs, model, id_col, text_col, all_evidence)),
        id_col,
        text_col,
    )
    return unnest_with_results(
        joined, score=_toxicity_probability(model), evidence=col("evidence")
    )


def filter_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    # If most examples are toxic, even a text with no toxic neighbour may reach the threshold.
    zero_vote_is_toxic = (1 + math.tanh(model.line[0] / 2)) / 2 >= threshold
    neighbours = _neighbours(
        docs, model, id_col, text_col, all_evidence=zero_vote_is_toxic
    )
    return anti_join_on_doc_key(
        docs,
        neighbours.where(_toxicity_probability(model) >= threshold),
        id_col,
        text_col,
    )
