"""Cluster near duplicates using SuperMinHash LSH, exact Jaccard verification and union-find.

Buckets are never truncated, but large ones still produce few candidate pairs. Identical shingle sets are deduplicated
first. Each bucket member is then compared with the bucket's most central member, which connects nearly all near
duplicates. Only members that remain in different groups need further comparison. If there are many, a lossless prefix
filter on their rarest shingles first prunes the pairs that cannot match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    row_number,
    struct,
    when,
)

from tickwire.llm.corpus import doc_id, text_function, text_hash
from tickwire.llm.ragged import list_array
from tickwire.llm.superminhash import SKETCH_SCHEMA, shingle_sets, sketch
from tickwire.scale.components import connected_components
from tickwire.scale.joins import skew_aware_join, materialize_join_side
from tickwire.scale.threads import ensure_min_partitions
from tickwire.storage.folders import materialize

# With up to this many members outside a bucket's largest group, pairwise comparison is cheaper than prefix filtering.
MAX_PAIRWISE_OUTSIDERS = 4


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 75

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def suffices(
        self, overlap: int | Column, left_size: int | Column, right_size: int | Column
    ) -> bool | Column:
        """Return whether sets of the given sizes that share `overlap` shingles meet the Jaccard threshold."""
        return (overlap > 0) & (
            100 * overlap >= self.percent * (left_size + right_size - overlap)
        )


class UnionFind:
    """Disjoint sets, each rooted at its smallest member. Roots have no entry in `parents`."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, member: int) -> int:
        root = member
        while root in self.parents:
            root = self.parents[root]
        while member != root:
            self.parents[member], member = root, self.parents[member]
        return root

    def union(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self.parents[max_root] = min_root


def _verify_and_union_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Verify each batch's pairs, skipping those already connected, and yield the root of each merged id."""
    for batch in batches:
        groups = UnionFind()
        for left, right, *texts in zip(
            batch["left"].to_pylist(), batch["right"].to_pylist(), *batch.columns[2:]
        ):
            if groups.find(left) != groups.find(right):
                left_shingles, right_shingles = (
                    similarity.shingles(text.as_py() or b"") for text in texts
                )
                if similarity.suffices(
                    len(left_shingles & right_shingles),
                    len(left_shingles),
                    len(right_shingles),
                ):
                    groups.union(left, right)
        members = list(groups.parents)
        roots = [groups.find(member) for member in members]
        yield pa.record_batch(
            {
                "member": pa.array(members, pa.int64()),
                "root": pa.array(roots, pa.int64()),
            }
        )


def _filter_texts_by_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return texts.join(materialize_join_side(ids.distinct())[0], "doc_id", "left_semi")


def _confirm(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify (`left`, `right`) candidate pairs and return edges with the same connectivity as the true matches."""
    pairs = pairs.distinct()
    for side in ("left", "right"):
        pairs = skew_aware_join(
            pairs,
            texts.select("doc_id", col("text").cast("binary")).toDF(
                side, f"{side}_text"
            ),
            [side],
        )
    pairs = pairs.select("left", "right", "left_text", "right_text")
    return materialize(
        pairs.mapInArrow(
            partial(_verify_and_union_pairs, similarity=similarity),
            "member long, root long",
        )
    )


def _candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id`, `n_shingles` and the bucket's `count` for each member of a multi-member bucket."""
    members = representatives.select(
        explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return materialize(skew_aware_join(members, shared_buckets, ["bucket"]))


def _pairs_with_centre(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each bucket's non-centre members and their candidate pairs with the centre.

    The centre is the member with the largest total bucket size across all bands.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("count").alias("company"))
    centres = (
        skew_aware_join(members, centrality, ["doc_id"])
        .groupBy("bucket")
        .agg(F.max(struct("company", "doc_id"))["doc_id"].alias("centre"))
    )
    non_centres = materialize(
        skew_aware_join(members.drop("count"), centres, ["bucket"]).filter(
            "doc_id != centre"
        )
    )
    return non_centres.drop("centre"), non_centres.select(
        col("doc_id").alias("left"), col("centre").alias("right")
    )


def _with_group(df: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    joined = skew_aware_join(df, components.toDF(id_col, "group"), [id_col], "left")
    return joined.withColumn("group", coalesce("group", id_col))


def _multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-group buckets with the largest group (`main`) and the count outside it (`outsiders`)."""
    group_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return materialize(
        skew_aware_join(members, bucket_stats.filter("outsiders > 0"), ["bucket"])
    )


def _prefix_filter_buckets(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Re-bucket members using positional prefix filtering (Xiao et al., 2008), which has no false negatives.

    The overlap of two sets is bounded by their rarest shared shingle plus the more frequent shingles after it. A
    member is therefore assigned to a shingle's bucket only if that upper bound (`reach`) can meet the threshold.
    Documents that share little more than one passage, or are heavily edited copies of one text, then share no bucket.
    """

    def hash_shingles(block: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(block, similarity.words)
        return list_array(
            np.concatenate(hash_sets).view(np.int64),
            np.array([len(hashes) for hashes in hash_sets]),
        )

    members = members.select("doc_id", "group", "n_shingles").distinct()
    shingles = explode(
        text_function(lambda: hash_shingles, "array<long>")("text")
    ).alias("bucket")
    postings = skew_aware_join(texts, members, ["doc_id"]).select(
        *members.columns, shingles
    )
    doc_freqs = (
        postings.groupBy("bucket")
        .agg(expr("IF(min(group) < max(group), count(*), NULL) AS holders"))
        .dropna()
    )
    freq_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "bucket")
    size = col("n_shingles")
    max_overlap = col("reach")
    postings = skew_aware_join(postings, doc_freqs, ["bucket"]).withColumn(
        "reach", row_number().over(freq_window)
    )
    postings = materialize(
        postings.filter(similarity.suffices(max_overlap, size, max_overlap)).drop(
            "holders"
        )
    )
    postings = skew_aware_join(
        postings,
        postings.groupBy("bucket").agg(F.min(size).alias("smallest")),
        ["bucket"],
    )
    return _multi_group_buckets(
        postings.filter(similarity.suffices(max_overlap, size, col("smallest"))).drop(
            "smallest"
        )
    )


def _remaining_candidate_pairs(
    unresolved: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs that share a bucket, are not yet connected, and could still meet the threshold."""
    has_few_outsiders = col("outsiders") <= MAX_PAIRWISE_OUTSIDERS
    members = unresolved.filter(has_few_outsiders).withColumn(
        "reach", col("n_shingles")
    )
    if not unresolved.filter(~has_few_outsiders).isEmpty():
        members = members.unionByName(
            _prefix_filter_buckets(
                unresolved.filter(~has_few_outsiders), texts, similarity
            )
        )
    member_struct = struct("doc_id", "group", "n_shingles", "reach")
    outsiders = members.filter("group != main").select(
        "bucket", member_struct.alias("b")
    )
    max_overlap = least("a.reach", "b.reach")
    return (
        skew_aware_join(
            members.select("bucket", member_struct.alias("a")), outsiders, ["bucket"]
        )
        .filter(col("a.group") != col("b.group"))
        .filter(
            similarity.suffices(max_overlap, col("a.n_shingles"), col("b.n_shingles"))
        )
        .select(
            least("a.doc_id", "b.doc_id").alias("left"),
            greatest("a.doc_id", "b.doc_id").alias("right"),
        )
    )


def _find_components(
    representatives: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    members = _candidate_buckets(representatives)
    texts = materialize(_filter_texts_by_id(texts, members.select("doc_id")))
    non_centres, pairs = _pairs_with_centre(members)
    components = connected_components(_confirm(pairs, texts, similarity))
    unresolved = _multi_group_buckets(_with_group(non_centres, components, "doc_id"))
    if unresolved.isEmpty():
        return components
    extra_edges = _confirm(
        _remaining_candidate_pairs(unresolved, texts, similarity), texts, similarity
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    bands: int = 48,
    band_size: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` for each row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. `component_id` is the smallest id in a
    connected component of matches, and the document with that id is kept. There are no false positives. The threshold
    is inclusive. With the defaults, LSH misses two in a million pairs exactly at the threshold and far fewer above it.

    A null or blank text has no shingles and no matches, and long texts are not truncated. Duplicate rows get the same
    result, and different texts with the same id share their matches. A row with a null id matches nothing and is kept.
    """
    texts = documents.select(doc_id(), "text")
    sketch_udf = text_function(
        lambda: partial(
            sketch, width=similarity.words, bands=bands, band_size=band_size
        ),
        SKETCH_SCHEMA,
    )
    sketches = ensure_min_partitions(texts).select(
        "doc_id", text_hash(), sketch_udf("text").alias("sketch")
    )
    sketches = materialize(sketches.select("doc_id", "text_hash", "sketch.*"))

    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    by_shingle_set = sketches.filter(is_matchable).groupBy(
        "set_digest", "n_shingles", "buckets"
    )
    components = _find_components(
        by_shingle_set.agg(F.min("doc_id").alias("doc_id")), texts, similarity
    )

    first_ids = (
        sketches.filter(is_matchable)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    joined = skew_aware_join(
        sketches.drop("buckets"),
        _with_group(first_ids, components, "first_id"),
        ["set_digest"],
        "left",
    )
    component = when(is_matchable, col("group")).otherwise(col("doc_id"))
    is_kept = component.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_kept.alias("kept"),
        "text_hash",
    )
