"""Group near-duplicate documents with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Documents with equal shingle sets become one node. Each tree sorts the nodes by its own rotation of their
signatures, and a region of that order is taken as deep as it must be to hold only a few nodes, which are
then candidates. Every link is confirmed on the full sets.

Where thousands of near copies share a prefix, neighbours in order and the region's most central node
connect most of them at linear cost. Links that are still missing join different groups within such a crowded
root. A prefix filter names the nodes that could have one, and their bitmaps are compared inside tiles, which
give out only the pairs that could reach the threshold. Both filters are exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from mudcast.llm.arrays import (
    to_list_array,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    slice_by_size,
)
from mudcast.llm.components import connected_components
from mudcast.llm.frames import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    ColumnDict,
    add_doc_keys,
    map_whole_partitions,
    map_text_batches,
    might_contain_key,
    scratch,
    materialize,
    compute_num_tasks,
    join_on_doc_key,
    unnest_with_results,
    anti_join_on_doc_key,
)
from mudcast.llm.shingles import HASHES_PER_WORD, ParityBitmaps, ShingleSets, Threshold
from mudcast.llm.tiles import map_tiles

DIGEST_COLUMNS = ["digest", "check"]
# Below its root of one signature word, a tree sorts by so many more.
TAIL_WORDS = 3
NODES_PER_PART = 1 << 10
# A part of a root, or one side of a tile, has sets of about so many shingles at most.
SHINGLES_PER_PART = 1 << 20
# A task scans entries of so many longs, of which each has these besides its bitmap.
WORDS_PER_TASK, ENTRY_WORDS = 1 << 22, 8
# The centre of a crowd is judged by bitmaps of at most so many longs.
CENTRE_WORDS = 64
PAIRS_PER_BATCH = 1 << 19
# The nodes of all candidates of one tile have sets that fit in a task.
CANDIDATES = "a long, b long, a_size long, b_size long, tile long"


def _compute_sketches(rows: DataFrame, width: int, trees: int) -> DataFrame:
    def nested(matrix: np.ndarray) -> pa.Array:
        return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    def sketch(batch: pa.RecordBatch) -> ColumnDict:
        sets = ShingleSets(batch["text"], width)
        sketches = {
            "size": sets.sizes,
            "signature": nested(sets.signatures(trees)),
            "parity": sets.parities(),
        }
        return {
            "doc": batch["doc"],
            "version": batch["version"],
            **dict(zip(DIGEST_COLUMNS, sets.digests())),
            **sketches,
        }

    ddl = "doc long, version long, digest long, check long, size long, signature array<long>, parity array<long>"
    return map_text_batches(rows.drop("row"), sketch, ddl)


def _build_lsh_forest(nodes: DataFrame, trees: int, region_size: int) -> DataFrame:
    """An entry per tree and node that shares its ``root`` there. Very large roots are dealt into parts."""
    roots = nodes.select("node", "size", posexplode("signature").alias("tree", "root"))
    parts = ceil(
        greatest(count("*") / NODES_PER_PART, F.sum("size") / SHINGLES_PER_PART)
    ).alias("parts")
    shared = (
        roots.groupBy("tree", "root")
        .agg(count("*").alias("count"), parts)
        .where(col("count") > 1)
    )
    tail = array(
        *(
            get("signature", (col("tree") + step) % trees)
            for step in range(1, TAIL_WORDS + 1)
        )
    )
    entries = (
        roots.drop("size")
        .join(shared.hint("shuffle_hash"), ["tree", "root"])
        .join(nodes, "node")
    )
    return entries.select(
        xxhash64("tree", "root").alias("root"),
        xxhash64(
            "tree", "root", pmod(xxhash64("tree", *DIGEST_COLUMNS), "parts")
        ).alias("tile"),
        ((col("count") > region_size) | (col("parts") > 1)).alias("crowded"),
        tail.alias("tail"),
        "node",
        "size",
        "parity",
    )


def _neighbours(
    common: np.ndarray, parities: ParityBitmaps, region_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidate pairs of positions in sorted order.

    ``common`` counts the hashes below the root that an entry shares with the one before; -1 starts a root.
    """
    unsettled = np.ones(len(common), bool)
    for depth in range(TAIL_WORDS * HASHES_PER_WORD + 1):
        starts = np.flatnonzero(common < depth)
        sizes = np.diff(starts, append=len(common))
        settling = np.flatnonzero(unsettled & np.repeat(sizes <= region_size, sizes))
        later = np.repeat(starts + sizes, sizes)[settling] - settling - 1
        yield np.repeat(settling, later), concat_ranges(settling + 1, later)
        unsettled[settling] = False
    starts = np.flatnonzero(common < 0)
    sizes = np.diff(starts, append=len(common))
    for start, size in zip(starts[sizes > region_size], sizes[sizes > region_size]):
        members = np.arange(start, start + size)
        bitmaps = parities.folded(
            members, min(CENTRE_WORDS, parities.widths[members].min())
        )
        bits = np.unpackbits(bitmaps.view(np.uint8), axis=1)
        centre = members[(bits != (bits.mean(axis=0) > 0.5)).sum(axis=1).argmin()]
        yield np.tile(members, 2)[:-1], np.concatenate(
            [np.full(size, centre), members[1:]]
        )


def _prefilter_pairs(
    entries: pa.RecordBatch,
    parities: ParityBitmaps,
    one: np.ndarray,
    other: np.ndarray,
    threshold: Threshold,
) -> ColumnDict:
    """Those pairs of entries whose sizes and bitmaps allow a link, as ``CANDIDATES``."""
    nodes = entries["node"].to_numpy()
    sizes = entries["size"].to_numpy()
    difference = np.maximum(
        parities.flips(one, other), np.abs(sizes[one] - sizes[other])
    )
    hopeful = threshold.allows_difference(difference, sizes[one] + sizes[other]) & (
        one != other
    )
    pairs = np.stack([one[hopeful], other[hopeful]])
    a, b = np.where(nodes[pairs[0]] < nodes[pairs[1]], pairs, pairs[::-1])
    tiles = entries["tile"].to_numpy()[pairs[0]]
    return {
        "a": nodes[a],
        "b": nodes[b],
        "a_size": sizes[a],
        "b_size": sizes[b],
        "tile": tiles,
    }


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    return materialize(
        candidates.groupBy("a", "b", "a_size", "b_size").agg(
            F.min("tile").alias("tile")
        )
    )


def _find_forest_candidates(
    entries: DataFrame, threshold: Threshold, region_size: int
) -> DataFrame:
    def scan(order: pa.RecordBatch) -> Iterator[ColumnDict]:
        hashes = (
            order["tail"]
            .flatten()
            .to_numpy()
            .reshape(len(order), -1)
            .astype(">i8")
            .view(">u2")
        )
        agreeing = np.logical_and.accumulate(
            hashes == np.roll(hashes, 1, axis=0), axis=1
        ).sum(axis=1)
        common = np.where(mark_run_starts(order["tile"].to_numpy()), -1, agreeing)
        parities = ParityBitmaps(order["parity"])
        return (
            _prefilter_pairs(order, parities, *pairs, threshold)
            for pairs in _neighbours(common, parities, region_size)
        )

    words = entries.agg(F.sum(F.size("parity") + ENTRY_WORDS)).first()[0] or 0
    dealt = entries.drop("root", "crowded").repartition(
        compute_num_tasks(entries.sparkSession, words, WORDS_PER_TASK), "tile"
    )
    return _deduplicate_candidates(
        map_whole_partitions(
            dealt.sortWithinPartitions("tile", "tail", "parity", "node"),
            scan,
            CANDIDATES,
        )
    )


def _compute_shingle_sets(rows: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    def shingle(batch: pa.RecordBatch) -> ColumnDict:
        sets = ShingleSets(batch["text"], width)
        return {
            "node": batch["node"],
            "shingles": to_list_array(sets.hashes.view(np.int64), sets.sizes),
        }

    wanted = materialize(nodes.select(*DOC_KEY_COLUMNS, "node"))
    texts = (
        rows.where(might_contain_key(wanted))
        .join(wanted.hint("shuffle_hash"), DOC_KEY_COLUMNS)
        .select("node", "text")
    )
    return map_text_batches(
        texts.dropDuplicates(["node"]), shingle, "node long, shingles array<long>"
    )


def _confirmed(
    candidates: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """The candidates that their full sets link. A set travels once to each task that needs it, not with each pair."""

    def confirm(rows: pa.RecordBatch) -> Iterator[ColumnDict]:
        rows = rows.sort_by("node")
        held = np.split(
            rows["shingles"].flatten().to_numpy(),
            sizes_to_offsets(list_sizes(rows["shingles"]))[1:-1],
        )
        nodes = rows["node"].to_numpy()
        b = rows["partners"].flatten().to_numpy()
        a = np.repeat(nodes, list_sizes(rows["partners"]))
        pairs = (
            (held[one], held[other])
            for one, other in nodes.searchsorted([a, b]).T.tolist()
        )
        linked = np.fromiter((is_linked(*pair) for pair in pairs), bool)
        yield {"a": a[linked], "b": b[linked]}

    def is_linked(one: np.ndarray, other: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            other.take(np.searchsorted(other, one), mode="clip") == one
        )
        return threshold.met_by_overlap(overlap, len(one) + len(other))

    sides = (
        candidates.select("tile", *side)
        for side in [("a", "a_size", "b"), ("b", "b_size", lit(None))]
    )
    ends = next(sides).union(next(sides)).toDF("tile", "node", "size", "partner")
    shingles = ends.drop("partner").distinct().agg(F.sum("size")).first()[0] or 0
    tasks = compute_num_tasks(sets.sparkSession, shingles, 2 * SHINGLES_PER_PART)
    task = pmod("tile", lit(tasks)).cast("int").alias("task")
    needed = ends.groupBy(task, "node").agg(collect_list("partner").alias("partners"))
    return map_whole_partitions(
        needed.join(sets, "node").repartitionById(tasks, "task"),
        confirm,
        "a long, b long",
    )


def _map_to_component_labels(
    rows: DataFrame, labels: DataFrame, column: str
) -> DataFrame:
    """Replace the nodes in ``column`` by the labels of their components."""
    joined = rows.join(labels.toDF(column, "component"), column, "left")
    return joined.withColumn(column, coalesce("component", column)).drop("component")


def _apply_prefix_filter(
    crowd: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """The rows of ``crowd(node, group)`` that could be linked with a node of another group.

    With shingles ordered from rare to common, two sets share at most those from their first common shingle on.
    So one of the first few shingles of such a node is also among the first few in another group.
    """
    members = sets.join(crowd, "node").select(
        "node", "group", F.size("shingles").alias("size"), "shingles"
    )
    shingles = members.withColumn("shingle", explode("shingles")).drop("shingles")
    is_mixed = (F.min("group") < F.max("group")).alias("mixed")
    counts = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("size").alias("smallest"), is_mixed
    )
    left = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    ranked = shingles.join(counts.where("mixed"), "shingle").withColumn("left", left)
    hopeful = threshold.met_by_overlap(
        col("left"), col("size") + greatest("left", "smallest")
    )
    prefixes = materialize(ranked.where(hopeful).select("node", "group", "shingle"))
    shared = prefixes.groupBy("shingle").agg(is_mixed).where("mixed")
    return prefixes.join(shared, "shingle").select("node", "group").distinct()


def _find_cross_group_candidates(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """The candidates among entries of one root and different groups; its largest group is not compared with itself."""

    def compare(strays: pa.Table, members: pa.Table) -> ColumnDict:
        both = pa.concat_batches(
            [
                *strays.to_batches(),
                *members.sort_by("root").cast(strays.schema).to_batches(),
            ]
        )
        roots = both["root"].to_numpy()
        groups = both["group"].to_numpy()
        parities = ParityBitmaps(both["parity"])
        low, high = (
            roots[len(strays) :].searchsorted(roots[: len(strays)], side)
            for side in ("left", "right")
        )
        found = []
        for some in slice_by_size(high - low, PAIRS_PER_BATCH):
            counts = high[some] - low[some]
            one = np.repeat(np.arange(some.start, some.stop), counts)
            other = concat_ranges(len(strays) + low[some], counts)
            apart = groups[one] < groups[other]
            found.append(
                _prefilter_pairs(both, parities, one[apart], other[apart], threshold)
            )
        return {
            name: np.concatenate([part[name] for part in found]) for name in found[0]
        }

    sizes = entries.groupBy("root", "group").count()
    largest = sizes.groupBy("root").agg(
        F.max(struct("count", "group"))["group"].alias("largest"), count("*")
    )
    mixed = entries.join(
        largest.toDF("root", "largest", "groups").where("groups > 1"), "root"
    )
    # Within its root, the largest group comes after all others.
    group = (
        when(col("group") == col("largest"), NULL_ID_SENTINEL)
        .otherwise(col("group"))
        .alias("group")
    )
    members = materialize(
        mixed.select("root", "node", "size", "parity", group, col("node").alias("id"))
    )
    weight = greatest("size", lit(SHINGLES_PER_PART // (4 * NODES_PER_PART)))
    bins = compute_num_tasks(
        entries.sparkSession,
        members.agg(F.sum(weight)).first()[0] or 0,
        SHINGLES_PER_PART // 2,
    )
    members = members.withColumn("bin", pmod("root", lit(bins)))
    strays = members.where(col("group") != NULL_ID_SENTINEL)
    return _deduplicate_candidates(
        map_tiles(
            strays, members, "bin", SHINGLES_PER_PART, compare, CANDIDATES, weight
        )
    )


def _assign_duplicate_groups(
    rows: DataFrame, width: int, similarity: float, miss_rate: float, region_size: int
) -> DataFrame:
    """Each distinct document's ``size``, its ``count`` of rows and the key of the ``first`` document of its group."""
    if not (
        0 < similarity <= 1 and 0 < miss_rate < 1 and width >= 1 and region_size >= 1
    ):
        raise ValueError(
            "similarity and miss_rate must lie between 0 and 1, width and region_size be positive"
        )
    threshold = Threshold.of(similarity)
    first = F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
    trees = math.ceil(
        math.log(miss_rate) / math.log(max(1 - similarity**HASHES_PER_WORD, miss_rate))
    )
    sketches = materialize(_compute_sketches(rows, width, trees))
    alike = (F.first(name).alias(name) for name in ("size", "signature", "parity"))
    distinct = sketches.where("size > 0").groupBy(DIGEST_COLUMNS).agg(first, *alike)
    nodes = materialize(
        distinct.select(
            "*", "first.*", monotonically_increasing_id().alias("node")
        ).drop("first")
    )

    with scratch(_build_lsh_forest(nodes, trees, region_size)) as entries:
        pairs = _find_forest_candidates(entries, threshold, region_size)
        crowded = entries.where("crowded")
        paired = (
            pairs.select(explode(array("a", "b")).alias("node"))
            .union(crowded.select("node"))
            .distinct()
        )
        with scratch(
            _compute_shingle_sets(rows, nodes.join(paired, "node"), width)
        ) as sets:
            labels = connected_components(_confirmed(pairs, sets, threshold))
            own_groups = nodes.select(
                *DOC_KEY_COLUMNS, *DIGEST_COLUMNS, "node", col("node").alias("group")
            )
            groups = materialize(_map_to_component_labels(own_groups, labels, "group"))
            crowd = materialize(
                groups.join(crowded.select("node").distinct(), "node").select(
                    "node", "group"
                )
            )
            if (
                not crowd.isEmpty()
                and not (
                    suspects := materialize(
                        _apply_prefix_filter(crowd, sets, threshold)
                    )
                ).isEmpty()
            ):
                missed = _confirmed(
                    _find_cross_group_candidates(
                        crowded.join(suspects, "node"), threshold
                    ),
                    sets,
                    threshold,
                )
                merges = connected_components(
                    _map_to_component_labels(
                        _map_to_component_labels(missed, labels, "a"), labels, "b"
                    )
                )
                groups = materialize(_map_to_component_labels(groups, merges, "group"))
    firsts = groups.join(groups.groupBy("group").agg(first), "group").select(
        *DIGEST_COLUMNS, "first"
    )
    documents = (
        sketches.groupBy(*DOC_KEY_COLUMNS, *DIGEST_COLUMNS, "size")
        .count()
        .join(firsts, DIGEST_COLUMNS, "left")
    )
    return materialize(
        documents.select(
            *DOC_KEY_COLUMNS,
            "size",
            "count",
            coalesce("first", struct(*DOC_KEY_COLUMNS)).alias("first"),
        )
    )


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    miss_rate: float = 1e-6,
    region_size: int = 8,
    repeats: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have at least this Jaccard ``similarity``.

    Words are separated by ASCII white space, with A-Z in lower case. A text of fewer words is one shingle, and
    one without words is linked with nothing. The forest gets enough trees to miss a link at the threshold
    with no more than ``miss_rate``; a region of more than ``region_size`` nodes is taken deeper.

    Adds ``n_shingles``, the smallest id that links lead to as ``component_id``, and ``kept``, which marks one
    document of each group. Repeated rows of that document are all marked; without ``repeats``, just one row of
    each document is returned.
    """
    memberships = _assign_duplicate_groups(
        add_doc_keys(docs, id_col, text_col), width, similarity, miss_rate, region_size
    )
    rows = join_on_doc_key(docs, memberships, id_col, text_col)
    if not repeats and not memberships.where("count > 1").isEmpty():
        # Under a key of their own the repeats are combined after the join, which is then free to split a hot key.
        once = (
            rows.where("count > 1")
            .withColumn("identity", struct(*DOC_KEY_COLUMNS))
            .dropDuplicates(["identity"])
        )
        rows = rows.where("count = 1").unionByName(once.drop("identity"))
    return unnest_with_results(
        rows,
        n_shingles=col("size"),
        component_id=nullif(col("first.doc"), lit(NULL_ID_SENTINEL)),
        kept=col("first") == struct(*DOC_KEY_COLUMNS),
    )


def remove_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    miss_rate: float = 1e-6,
    region_size: int = 8,
) -> DataFrame:
    """One row, unchanged, of each document that ``group_near_duplicates`` marks as kept."""
    rows = add_doc_keys(docs, id_col, text_col)
    memberships = _assign_duplicate_groups(
        rows, width, similarity, miss_rate, region_size
    )
    is_first = col("first") == struct(*DOC_KEY_COLUMNS)
    is_repeated = col("count") > 1
    single = anti_join_on_doc_key(
        docs, memberships.where(~is_first | is_repeated), id_col, text_col
    )
    if (
        repeated := materialize(
            memberships.where(is_first & is_repeated).select(DOC_KEY_COLUMNS)
        )
    ).isEmpty():
        return single
    once = (
        rows.join(repeated, DOC_KEY_COLUMNS)
        .groupBy(struct(*DOC_KEY_COLUMNS))
        .agg(F.first("row").alias("row"))
    )
    return single.union(once.select("row.*"))
