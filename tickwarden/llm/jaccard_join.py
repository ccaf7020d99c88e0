"""Exact Jaccard similarity self-join of documents on word shingles, implemented as a T-occurrence search.

1. Prune documents that share too few shingles with the rest of the corpus, and deduplicate identical sets.
2. Shingles that occur in exactly the same sets have identical posting lists. Collapse them into one weighted list,
   which reduces each set to a few numbers. Two similar sets must share one of their rarest lists (prefix filtering).
3. Co-locate sets that share a prefix list in the same bounded shard where possible, and search each shard with
   DivideSkip. This finds nearly all links, even within a very large near-duplicate cluster.
4. Only where a prefix list still spans several components, the smaller components probe the other shards on that list.

When listing the pairs themselves, each set is treated as its own component so that the search skips no matches.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickwarden.llm.components import connected_components, with_component_roots
from tickwarden.llm.corpus import filter_kept_documents
from tickwarden.llm.divide_skip import ShardIndex, ShingleSet
from tickwarden.llm.shingles import build_shingle_sets
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

# A shard holds fewer sets when the average number of posting lists per set exceeds this.
_MAX_LISTS_PER_SET = 2000
_OUTPUT_BATCH_ROWS = 50_000


class SimilarPairs(NamedTuple):
    """A similarity join result, grouped into equivalence classes so that duplicates do not multiply the pairs.

    `pairs` has `class_id`, the greater `other_class_id`, their `n_shared` shingles and their `jaccard` similarity.
    `members` has `doc_id` and `class_id`, with one row per input row.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, shard_sets: int = 512
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the row's connected
    component), `kept` (true for that document) and `doc_key`. Shingles are compared by 64-bit hashes. `shard_sets`
    bounds the size of a task's index and does not change the result.

    A text with fewer than `width` words forms a single shingle. A null or wordless text has no shingles and no links.
    Duplicate rows get the same result; other rows that share an id are treated as separate documents. A row with a
    null id links like any other, and is kept only if every id in its component is null.
    """
    ratio = _validate_and_convert_threshold(width, threshold, shard_sets)
    doc_sets, classes, sets = _group_identical_sets(docs, width, ratio)
    class_roots = with_component_roots(
        classes, _find_components(sets, ratio, shard_sets), "set_id"
    )
    components = class_roots.groupBy("root").agg(
        F.min("first_doc").alias("keeper"), count("*").alias("n_sets")
    )
    representatives = join_lookup(class_roots, components, ["root"], key_rows="n_sets")
    return _with_representatives(doc_sets, representatives).select(
        "doc_key.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        (col("keeper") == col("doc_key")).alias("kept"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component found by `find_near_duplicates`, with all columns unchanged."""
    return filter_kept_documents(docs, find_near_duplicates(docs, width, threshold))


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, shard_sets: int = 512
) -> SimilarPairs:
    """Return every link within the components of `find_near_duplicates`, with its Jaccard similarity.

    Documents with identical sets form a class identified by its smallest id, and only pairs of classes are listed.
    Mutually similar but distinct sets still produce a quadratic number of pairs, so use the components to deduplicate.

    Null and wordless texts form their own classes and appear in no pair. Duplicate rows are each listed as a member
    of their class, a class with only null ids has a null class id, and other columns are ignored.
    """
    ratio = _validate_and_convert_threshold(width, threshold, shard_sets)
    doc_sets, classes, sets = _group_identical_sets(docs, width, ratio)
    indexed_sets = stage(_assign_shards(sets, ratio, shard_sets), "shards")
    probes = _build_probes(
        indexed_sets, stage(_find_probe_shards(indexed_sets), "visits")
    )
    overlaps = stage(_find_overlaps(indexed_sets, probes, ratio), "overlaps")
    for side in ("node", "other"):
        overlaps = join_lookup(
            overlaps,
            classes.select("set_id", "first_doc").toDF(side, f"{side}_doc"),
            [side],
        )
    pairs = overlaps.select(
        least("node_doc", "other_doc")["doc_id"].alias("class_id"),
        greatest("node_doc", "other_doc")["doc_id"].alias("other_class_id"),
        "n_shared",
        (col("n_shared") / col("n_union")).alias("jaccard"),
    )
    members = _with_representatives(
        doc_sets, classes.withColumnRenamed("first_doc", "keeper")
    )
    return SimilarPairs(
        pairs, members.select("doc_key.doc_id", col("keeper.doc_id").alias("class_id"))
    )


def _validate_and_convert_threshold(
    width: int, threshold: float, shard_sets: int
) -> Fraction:
    if width < 1 or shard_sets < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles and shards cannot be empty, and the threshold lies above 0 and up to 1"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _group_identical_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's shingle set, the classes of identical candidate sets, and one set per class."""
    doc_sets = build_shingle_sets(docs, width, threshold).withColumn(
        "serial", monotonically_increasing_id()
    )
    doc_sets = stage(doc_sets, "shingle-sets")
    candidates = doc_sets.dropna(subset="digest")
    class_aggs = (
        F.min("serial").alias("set_id"),
        F.min("doc_key").alias("first_doc"),
        count("*").alias("n_rows"),
    )
    classes = stage(candidates.groupBy("digest").agg(*class_aggs), "equal-sets")
    sets = join_lookup(
        candidates.withColumnRenamed("serial", "set_id"),
        classes.select("set_id"),
        ["set_id"],
        "semi",
    )
    return doc_sets, classes, sets


def _with_representatives(doc_sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each row's class representative as `keeper`. A row that cannot match any other represents itself."""
    representatives = classes.select("digest", "n_rows", "keeper")
    joined = join_lookup(
        doc_sets.dropna(subset="digest"),
        representatives,
        ["digest"],
        "left",
        key_rows="n_rows",
    )
    joined = joined.unionByName(
        doc_sets.filter("digest IS NULL"), allowMissingColumns=True
    )
    return joined.withColumn("keeper", coalesce("keeper", "doc_key"))


def _find_components(
    sets: DataFrame, threshold: Fraction, shard_sets: int
) -> DataFrame:
    indexed_sets = _assign_shards(sets, threshold, shard_sets)
    # When a `home` key is salted across several shards, each set also probes a random one to connect those shards.
    random_probes = indexed_sets.filter(_shard_key(1) != _shard_key(0)).withColumn(
        "shard", _shard_key(1)
    )
    local_components = connected_components(
        _search(indexed_sets, random_probes, threshold, among_residents=True)
    )

    indexed_sets = stage(
        with_component_roots(indexed_sets.drop("root"), local_components, "set_id"),
        "shards",
    )
    probe_shards = stage(_find_probe_shards(indexed_sets), "visits")
    target_sets = indexed_sets.join(
        probe_shards.select("shard").distinct(), "shard", "semi"
    )
    remote_links = _search(
        target_sets,
        _build_probes(indexed_sets, probe_shards),
        threshold,
        among_residents=False,
    )
    return connected_components(remote_links.union(local_components))


def _assign_shards(sets: DataFrame, threshold: Fraction, shard_sets: int) -> DataFrame:
    """Return each set's profile with the `shard` that indexes it and a `root` initialised to its own id."""
    profiles = stage(_build_set_profiles(sets, threshold), "set-profiles")
    load = greatest(count("*"), F.sum(F.size("keys")) / _MAX_LISTS_PER_SET)
    shard_counts = profiles.groupBy("home").agg(
        ceil(load / shard_sets).alias("n_shards"), count("*").alias("n_sets")
    )
    joined = join_lookup(
        profiles,
        shard_counts.filter("n_shards > 1"),
        ["home"],
        "left",
        key_rows="n_sets",
    )
    return joined.withColumns({"shard": _shard_key(0), "root": col("set_id")})


def _shard_key(seed: int) -> Column:
    return array(
        "home", pmod(xxhash64("set_id", lit(seed)), coalesce("n_shards", lit(1)))
    )


def _build_set_profiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's posting list `keys` and `weights`, its `prefix`, and `home`, its longest prefix list's key.

    A prefix entry holds a list's `key` and `reach`, the maximum size of a matching set that shares no rarer list.
    Sets whose prefix contains only shingles unique to them are dropped.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    lists = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"), bit_xor(xxhash64("set_id")).alias("key")
    )
    shared_postings = join_lookup(
        postings, lists.filter("n_sets > 1"), ["shingle"], key_rows="n_sets"
    )
    weighted = shared_postings.groupBy("set_id", "size", "n_sets", "key").agg(
        count("*").alias("weight")
    )

    frequency_window = Window.partitionBy("set_id").orderBy(desc("n_sets"), desc("key"))
    overlap = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    max_match_size = call_function(
        "div", col("overlap") * (numerator + denominator), lit(numerator)
    ) - col("size")
    in_prefix = col("overlap") * denominator >= col("size") * numerator
    profiles = (
        weighted.withColumn("overlap", overlap)
        .groupBy("set_id", "size")
        .agg(
            collect_list(struct("key", "weight")).alias("lists"),
            collect_list(
                when(in_prefix, struct("key", max_match_size.alias("reach")))
            ).alias("prefix"),
            max_by("key", when(in_prefix, struct("n_sets", "key"))).alias("home"),
        )
    )
    return profiles.dropna(subset="home").select(
        "set_id",
        "size",
        col("lists.key").alias("keys"),
        col("lists.weight").alias("weights"),
        "prefix",
        "home",
    )


def _find_probe_shards(indexed_sets: DataFrame) -> DataFrame:
    """Pair each `set_id` with every other `shard` that may hold a similar set from a larger component."""
    component_sizes = indexed_sets.groupBy("root").agg(count("*").alias("n_members"))
    prefix_entries = join_lookup(
        indexed_sets, component_sizes, ["root"], key_rows="n_members"
    ).select(
        "set_id",
        "size",
        "shard",
        struct("n_members", "root").alias("rank"),
        inline("prefix"),
    )
    shard_bounds = prefix_entries.groupBy("key", col("shard").alias("host")).agg(
        F.max("rank").alias("host_rank"),
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    shard_bounds = stage(shard_bounds, "hosts")
    key_bounds = shard_bounds.groupBy("key").agg(
        F.max("host_rank").alias("host_rank"),
        F.min("host_size").alias("host_size"),
        F.max("host_reach").alias("host_reach"),
    )
    is_candidate = "rank < host_rank AND host_size <= reach AND size <= host_reach"
    candidates = (
        join_lookup(prefix_entries, key_bounds, ["key"])
        .filter(is_candidate)
        .select(prefix_entries.columns)
    )
    routes = (
        join_lookup(candidates, shard_bounds, ["key"])
        .filter(is_candidate)
        .filter("shard != host")
    )
    return routes.select("set_id", col("host").alias("shard")).distinct()


def _build_probes(indexed_sets: DataFrame, probe_shards: DataFrame) -> DataFrame:
    """Replicate each set's profile once for every `shard` that it probes."""
    return join_lookup(
        probe_shards,
        indexed_sets.drop("shard").join(probe_shards, "set_id", "semi"),
        ["set_id"],
    )


def _search(
    indexed_sets: DataFrame,
    probes: DataFrame,
    threshold: Fraction,
    among_residents: bool,
) -> DataFrame:
    """Find links between component roots by indexing each shard's sets and streaming its probes against the index."""

    def match_set(index: ShardIndex, query: ShingleSet, is_probe: bool) -> list[tuple]:
        matched_groups = index.link(query) if is_probe or among_residents else []
        if not is_probe:
            index.add(query._replace(group=min([query.group, *matched_groups])))
        return [(query.group, other) for other in matched_groups]

    return _map_shards(indexed_sets, probes, threshold, match_set, ["node", "other"])


def _find_overlaps(
    indexed_sets: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each similar pair once, emitted by the higher set id within a shard or the lower one across shards."""

    def match_set(index: ShardIndex, query: ShingleSet, is_probe: bool) -> list[tuple]:
        matches = [
            (query.group, *match)
            for match in index.partners(query, query.group if is_probe else 0)
        ]
        if not is_probe:
            index.add(query)
        return matches

    return _map_shards(
        indexed_sets,
        probes,
        threshold,
        match_set,
        ["node", "other", "n_shared", "n_union"],
    )


def _map_shards(
    indexed_sets: DataFrame,
    probes: DataFrame,
    threshold: Fraction,
    match_set: Callable[[ShardIndex, ShingleSet, bool], list[tuple]],
    output_columns: list[str],
) -> DataFrame:
    """Call `match_set` with each shard's index on its own sets, then its probes, and return the integer result rows."""
    columns = "shard", "root", "size", "keys", "weights"
    rows = indexed_sets.select(*columns, lit(False).alias("is_visitor")).union(
        probes.select(*columns, lit(True))
    )

    def iter_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        current_shard, index = None, ShardIndex(threshold)
        for batch in batches:
            column_values = (
                batch[name].to_pylist()
                for name in ("shard", "root", "size", "is_visitor")
            )
            for shard, root, size, is_probe, *lists in zip(
                *column_values, batch["keys"], batch["weights"]
            ):
                if shard != current_shard:
                    current_shard = shard
                    index = ShardIndex(threshold)
                query = ShingleSet(
                    root,
                    size,
                    *(list_scalar.values.to_numpy().tolist() for list_scalar in lists),
                )
                yield from match_set(index, query, is_probe)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = iter_matches(batches)
        while batch_rows := list(islice(matches, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                dict(zip(output_columns, np.array(batch_rows, np.int64).T))
            )

    sorted_rows = rows.repartition("shard").sortWithinPartitions(
        "shard", "is_visitor", "root"
    )
    return sorted_rows.mapInArrow(
        search_partition, ", ".join(f"{name} bigint" for name in output_columns)
    )
