"""Audit how up to five document filters overlap, in every order in which they could be applied.

The rows remaining after a step depend only on the set of filters applied so far. Each document is therefore encoded
as a 32-bit mask whose bit ``s`` is set if it passes the filter subset ``s``, and a positional popcount gives the
survivor counts of all subsets in one pass. Every metric for every order is derived from differences of those counts.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from mudcast.llm.arrays import mark_run_starts
from mudcast.llm.frames import (
    NULL_ID_SENTINEL,
    ColumnDict,
    to_string_or_empty,
    coalesce_batches,
    map_batch_iterator,
    quoted,
    materialize,
    unnest_with_results,
)

MAX_FILTERS = 5
NUM_SUBSETS = 1 << MAX_FILTERS
# For each filter, a bitmask of the subsets that exclude it.
SUBSETS_WITHOUT_FILTER = [
    sum(1 << subset for subset in range(NUM_SUBSETS) if not subset >> index & 1)
    for index in range(MAX_FILTERS)
]
MASKS_PER_BATCH = 1 << 18


def flag_exact_duplicates(
    docs: DataFrame, digest_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``is_copy``, which is true if a row with a smaller id has the same digest. Null ids sort last.

    Rows are joined to the first occurrences on both digest and id, so large duplicate groups do not skew the join.
    """
    doc_id = coalesce(col(quoted(id_col)).cast("long"), lit(NULL_ID_SENTINEL))
    keyed_docs = materialize(docs.select(struct("*").alias("row"), doc_id.alias("doc")))
    keyed_docs = keyed_docs.withColumn("digest", struct(col("row")[digest_col]))
    first_occurrences = keyed_docs.groupBy("digest").agg(
        F.min("doc").alias("doc"), lit(True).alias("holds")
    )
    return unnest_with_results(
        keyed_docs.join(first_occurrences, ["digest", "doc"], "left"),
        is_copy=col("holds").isNull(),
    )


def survival_bitmask(fail_conditions: Sequence[Column]) -> Column:
    """Return a bitmask of the filter subsets that a row passes. A null condition counts as passing."""
    all_subsets = lit(2**NUM_SUBSETS - 1)
    filter_masks = (
        when(failed, SUBSETS_WITHOUT_FILTER[index]).otherwise(all_subsets)
        for index, failed in enumerate(fail_conditions)
    )
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), filter_masks, all_subsets)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count, for each bit position, how many of the unsigned 32-bit ``words`` have that bit set.

    A carry-save adder reduces three words of one weight to a sum of that weight and a carry of twice the weight,
    for all positions at once. At most two words of each weight remain, and only those are unpacked into bits.
    """
    counts = np.zeros(NUM_SUBSETS, np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while num_triples := len(words) // 3:
            (a, b, c), remainder = (
                words[: 3 * num_triples].reshape(3, num_triples),
                words[3 * num_triples :],
            )
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            words = np.concatenate([partial_sum ^ c, remainder])
        counts += weight * (words[:, None] >> np.arange(NUM_SUBSETS) & 1).sum(axis=0)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def count_survivors_by_subset(
    docs: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column,
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Count the rows of each ``part`` that pass each filter subset, as ``survivors[label][subset]``.

    Label index 0 covers all rows, followed by one entry for each of ``labels``.
    """
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"there must be 1 to {MAX_FILTERS} filters")
    label_cols = [
        coalesce(label, lit(False)).alias(f"label_{n}")
        for n, label in enumerate([lit(True), *labels])
    ]
    encoded_docs = docs.select(
        to_string_or_empty(part).alias("part"),
        survival_bitmask(fail_conditions).alias("word"),
        *label_cols,
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        for batch in coalesce_batches(batches, MASKS_PER_BATCH):
            parts, bitmasks = batch["part"].dictionary_encode(), batch[
                "word"
            ].to_numpy().astype(np.uint32)
            label_flags = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns[2:]
            ]
            order = np.argsort(parts.indices.to_numpy(), kind="stable")
            groups = np.split(
                order,
                np.flatnonzero(mark_run_starts(parts.indices.to_numpy()[order]))[1:],
            )
            counts = [
                np.hstack(
                    [
                        positional_popcount(bitmasks[group[has_label[group]]])
                        for has_label in label_flags
                    ]
                )
                for group in groups
            ]
            yield {"part": parts.dictionary, "counts": counts}

    partial_counts = map_batch_iterator(
        encoded_docs, count_partition, "part string, counts array<long>"
    ).select("part", posexplode("counts"))
    totals = partial_counts.groupBy("part", "pos").agg(F.sum("col").alias("total"))
    flat_counts = totals.groupBy("part").agg(
        sort_array(collect_list(struct("pos", "total")))["total"].alias("flat")
    )
    by_label = (
        F.slice("flat", 1 + label_index * NUM_SUBSETS, 1 << len(fail_conditions))
        for label_index in range(len(label_cols))
    )
    return flat_counts.select("part", array(*by_label).alias("survivors"))


def _steps(filter_names: Sequence[str], separator: str) -> Column:
    """Return every step of every filter order, with its filter index (``place``) and the subset applied ``before`` it."""
    steps = [
        {
            "filter_order": separator.join(
                filter_names[filter_index] for filter_index in order
            ),
            "step": step_index + 1,
            "place": filter_index,
            "before": sum(1 << prior_index for prior_index in order[:step_index]),
        }
        for order in permutations(range(len(filter_names)))
        for step_index, filter_index in enumerate(order)
    ]
    return from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, place int, before int>>",
    )


def _count_removed_across_orders(
    survivors: Column, filter_bit: Column, num_filters: int
) -> Column:
    """Sum the rows a filter removes after each subset, weighted by the number of orders in which it follows that subset."""
    order_counts = lit(
        [
            factorial(size) * factorial(num_filters - 1 - size)
            for size in range(num_filters)
        ]
        + [0]
    )

    def weighted_removals(survivor_count: Column, subset: Column) -> Column:
        return order_counts[bit_count(subset)] * (
            survivor_count - survivors[filter_bit.bitwiseOR(subset)]
        )

    return aggregate(
        transform(survivors, weighted_removals),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    labels: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return filter metrics with one row per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps each name to a condition that is true for failing rows. The step's ``filter`` has these counts
    within the part: ``kept`` after it, ``removed`` by it, ``redundant`` (fail it, but were removed earlier),
    ``unique_fails`` (fail only this filter), ``<label>_lost`` (removed by it and have that label) and ``shapley``
    (removed by it, summed over all orders).

    Null conditions and labels are treated as false, and a null part as the empty string. Duplicate rows are each
    counted, and empty input returns no rows. Input columns are only read through the given expressions, so column
    names cannot collide.
    """
    labels, filter_names = labels or {}, list(filters)
    survivor_counts = count_survivors_by_subset(
        docs, list(filters.values()), part, list(labels.values())
    )
    steps = survivor_counts.select("*", inline(_steps(filter_names, separator)))
    filter_bit = expr("shiftleft(1, place)")
    prior_subset = col("before")
    all_filters = (1 << len(filter_names)) - 1
    survivors = col("survivors")[0]

    def count_removed(label_index: int) -> Column:
        return (
            col("survivors")[label_index][prior_subset]
            - col("survivors")[label_index][prior_subset + filter_bit]
        )

    return steps.select(
        "part",
        "filter_order",
        "step",
        survivors[prior_subset + filter_bit].alias("kept"),
        count_removed(0).alias("removed"),
        (survivors[0] - survivors[filter_bit] - count_removed(0)).alias("redundant"),
        (survivors[all_filters - filter_bit] - survivors[all_filters]).alias(
            "unique_fails"
        ),
        *(
            count_removed(label_index).alias(f"{name}_lost")
            for label_index, name in enumerate(labels, 1)
        ),
        _count_removed_across_orders(survivors, filter_bit, len(filter_names)).alias(
            "shapley"
        ),
        lit(filter_names)[col("place")].alias("filter"),
    )
