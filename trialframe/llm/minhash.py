"""Near-duplicate document clustering with bottom-k MinHash sketches.

A sketch is the k smallest hashes of a document's shingles. Near duplicates share most of their
sketches, so each document only needs to be on the inverted lists of its few rarest values (prefix
filtering), which keeps boilerplate from generating candidates. Lists that start with the same
document form one bucket, keyed by the ``home`` column, and are searched together: list overlaps
generate candidate pairs, the sketch of each pair's union filters them, and the full shingle sets
verify them.

Skew is handled in three ways, none of which loses a match:

- Documents with identical shingle sets are deduplicated before the search.
- Members of an oversized bucket are reindexed by their full sets. These need no margin for sampling
  error, so only documents that can actually reach the threshold stay on the long lists.
- Buckets that are still oversized are searched in overlapping chunks, which connects a cluster of
  near duplicates with linear work. Members outside the bucket's largest component are then compared
  with all other members, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trialframe.functions.basics import column
from trialframe.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    segment_ids,
    find_runs,
)
from trialframe.llm.blocks import Block, BlockedCorpus, HashOccurrences
from trialframe.llm.sketches import SimilarityCriteria, link_near_duplicates
from trialframe.operators.components import connected_components
from trialframe.operators.skew import repartition_by_keys
from trialframe.sources.tables import write_table
from trialframe.workspace import checkpoint, scratch_folder

# A document's weight towards the group size is 1, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 2000

_INDEXED_DOC_SCHEMA = """doc_id long, n_shingles long, digest binary, text string,
    homes array<struct<home:long, reach:long, values:array<long>>>"""


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.85,
    shingle_words: int = 5,
    sketch_size: int = 128,
    group_size: int = 150,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents that match, directly or transitively, by Jaccard similarity.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Every match is verified on the full shingle sets,
    and a pair at the ``threshold`` is missed with probability below one in a billion.
    ``sketch_size`` and ``group_size`` (the number of documents a task compares at once) only affect
    performance.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the cluster) and ``kept`` (whether that is the row's own id). Rows with null text or no
    words never match. Rows with a null id never match either, and are kept. Rows with the same id
    are treated as one document and get the same result. Empty input gives empty output.
    """
    if not 0 < threshold <= 1 or min(shingle_words, sketch_size, group_size) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and the sizes at least 1"
        )
    similarity = SimilarityCriteria(
        Fraction(threshold).limit_denominator(), shingle_words, sketch_size
    )
    texts_df = docs.select(column(id_column).cast("long"), column(text_column)).toDF(
        "doc_id", "text"
    )

    with scratch_folder(docs.sparkSession, "minhash") as scratch_dir:
        paths = (f"{scratch_dir}/{i}" for i in count())
        search = _NearDuplicateSearch(
            similarity, group_size, lambda df: write_table(df, next(paths))
        )
        indexed_df = search.put_on_lists(texts_df, full_sets=False)
        distinct_df = search.store(_deduplicate_shingle_sets(indexed_df))
        roots_df = _with_component(distinct_df, search.components(distinct_df)).select(
            "digest", "component"
        )
        component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
        result_df = indexed_df.join(roots_df, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return checkpoint(result_df)


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the lowest-id document in each :func:`near_duplicate_groups` cluster, with all columns."""
    groups_df = near_duplicate_groups(docs, id_column=id_column, **options)
    duplicates_df = groups_df.where(~col("kept")).select(col("doc_id").alias(id_column))
    return docs.join(
        duplicates_df, docs[id_column] == duplicates_df[id_column], "left_anti"
    )


class _NearDuplicateSearch:
    """Spark pipeline from documents to components; ``store`` writes a table and reads it back."""

    def __init__(
        self,
        similarity: SimilarityCriteria,
        group_size: int,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.similarity = similarity
        self.group_size = group_size
        self.store = materialize

    def put_on_lists(self, docs: DataFrame, full_sets: bool) -> DataFrame:
        """Index documents, returning set size, digest, buckets (``homes``) and, if bucketed, text."""
        similarity = self.similarity
        corpus = BlockedCorpus(docs.select("doc_id", "text"), "doc_id", "text")
        counts = corpus.look_up(
            lambda block: _InvertedListAssigner(block, similarity, full_sets).values
        )
        indexed_df = corpus.apply(
            lambda block, block_counts: _InvertedListAssigner(
                block, similarity, full_sets
            ).rows(block_counts),
            _INDEXED_DOC_SCHEMA,
            counts,
        )
        return self.store(indexed_df)

    def components(self, docs: DataFrame) -> DataFrame:
        """Map each matched document (``node``) to the smallest id in its connected component."""
        members_df = self._members(docs)
        is_oversized = col("n_chunks") > 1
        oversized_df = members_df.where(is_oversized)
        if oversized_df.isEmpty():
            return _compute_components(self._links(_assign_chunks(members_df), docs))

        reindexed_df = self.put_on_lists(
            docs.join(oversized_df, "doc_id", "left_semi"), full_sets=True
        )
        # The two indexes assign bucket keys independently, so rehash to keep their groups separate.
        rebucketed_df = self._members(reindexed_df).withColumn("home", xxhash64("home"))
        chunks_df = _assign_chunks(
            members_df.where(~is_oversized).unionByName(rebucketed_df)
        )
        components_df = _compute_components(self._links(chunks_df, docs))
        if rebucketed_df.where(is_oversized).isEmpty():
            return components_df
        tiles_df = self._in_tiles(
            _with_component(rebucketed_df.where(is_oversized), components_df)
        )
        edges_df = self.store(self._links(tiles_df, docs))
        return (
            components_df
            if edges_df.isEmpty()
            else _compute_components(components_df.unionByName(edges_df))
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return one row per bucket and document that could match another in that bucket."""
        weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT)
        members_df = docs.select(
            "doc_id", "n_shingles", weight.alias("weight"), inline("homes")
        )
        buckets_df = members_df.groupBy("home").agg(
            F.count("*").alias("n_members"),
            F.min("n_shingles").alias("smallest_set"),
            self._n_chunks(F.sum("weight")).alias("n_chunks"),
        )
        can_match = self.similarity.reached(
            *map(col, ("reach", "n_shingles", "smallest_set"))
        )
        # Materialize first: AQE can split a skewed bucket when joining a table, but not an aggregate.
        shared_buckets_df = self.store(buckets_df.where(col("n_members") > 1))
        return self.store(members_df.join(shared_buckets_df, "home").where(can_match))

    def _in_tiles(self, members_df: DataFrame) -> DataFrame:
        """Assign tiles that pair each member outside a bucket's largest component with all others."""
        component_weights_df = members_df.groupBy("home", "component").agg(
            F.sum("weight").alias("weight")
        )
        buckets_df = component_weights_df.groupBy("home").agg(
            F.max(struct("weight", "component"))["component"].alias("core"),
            self._n_chunks(F.max("weight")).alias("n_core"),
            self._n_chunks(F.sum("weight") - F.max("weight")).alias("n_outside"),
        )
        n_core = col("n_core")
        n_outside = col("n_outside")
        salt = xxhash64("doc_id")
        in_core = col("component") == col("core")
        chunk_id = when(in_core, n_outside + pmod(salt, n_core)).otherwise(
            pmod(salt, n_outside)
        )
        n_paired_chunks = when(in_core, n_outside).otherwise(n_outside + n_core)
        return (
            members_df.join(self.store(buckets_df.where(n_outside > 0)), "home")
            .withColumn("met", explode(sequence(lit(0), n_paired_chunks - 1)))
            .withColumn(
                "group",
                xxhash64("home", least(chunk_id, "met"), greatest(chunk_id, "met")),
            )
        )

    def _links(self, grouped_df: DataFrame, docs: DataFrame) -> DataFrame:
        similarity = self.similarity
        members_df = grouped_df.select(
            "group", "doc_id", "component", "reach", "values"
        )
        partitioned_df = repartition_by_keys(
            members_df.join(docs.select("doc_id", "text"), "doc_id"), "group"
        )
        return partitioned_df.groupBy("group").applyInArrow(
            lambda group: link_near_duplicates(group, similarity),
            "node long, root long",
        )

    def _n_chunks(self, weight: Column) -> Column:
        return ceil(weight / self.group_size)


def _deduplicate_shingle_sets(indexed_df: DataFrame) -> DataFrame:
    any_value_aggs = [
        any_value(name).alias(name) for name in ("n_shingles", "text", "homes")
    ]
    candidates_df = indexed_df.where(col("text").isNotNull())
    return candidates_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *any_value_aggs
    )


def _assign_chunks(members_df: DataFrame) -> DataFrame:
    """Hash each member into two chunks of its bucket, so that components connect across chunks."""
    chunk_ids = [
        pmod(xxhash64("doc_id", "home", lit(seed)), "n_chunks") for seed in (1, 2)
    ]
    chunked_df = members_df.withColumn(
        "chunk", explode(array_distinct(array(*chunk_ids)))
    )
    return chunked_df.withColumns(
        {"group": xxhash64("home", "chunk"), "component": col("doc_id")}
    )


def _with_component(docs: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = docs.join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("component", coalesce("root", "doc_id"))


def _compute_components(edges_df: DataFrame) -> DataFrame:
    return connected_components(edges_df, "node", "root")


class _InvertedListAssigner:
    """Assigns the documents in one block to inverted lists."""

    def __init__(
        self, block: Block, similarity: SimilarityCriteria, full_sets: bool
    ) -> None:
        self.block, self.full_sets = block, full_sets
        self.sets = similarity.shingle_sets(block.texts)
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.slack = (similarity.set_slack if full_sets else similarity.sketch_slack)(
            self.sizes
        )
        n_values = (
            self.sizes if full_sets else np.minimum(self.sizes, similarity.sketch_size)
        )
        self.n_values = n_values * block.has_id
        hashes = np.concatenate(
            [shingles[:n] for shingles, n in zip(self.sets, self.n_values)]
        )
        rows = segment_ids(self.n_values)
        self.values = HashOccurrences(
            block, hashes, rows, np.zeros_like(rows), routes=hashes
        )

    def rows(self, counts: pa.Table) -> pa.Table:
        """Index each document by its rarest hashes, using one more than a match could be missing."""
        first_seen = self.values.firsts(counts)
        hashes = self.values.hashes
        rows = self.values.rows
        rarity_order = np.lexsort((first_seen.counts, rows))
        ranks = np.arange(len(rows)) - lengths_to_offsets(self.n_values)[rows]
        is_selected = (ranks <= self.slack[rows]) & first_seen.shared[rarity_order]
        selected = rarity_order[is_selected]
        ranks = ranks[is_selected]
        bucket_order = np.lexsort((first_seen.doc_ids[selected], rows[selected]))
        selected = selected[bucket_order]
        ranks = ranks[bucket_order]

        bucket_starts, n_lists = find_runs(rows[selected], first_seen.doc_ids[selected])
        bucket_rows = rows[selected[bucket_starts]]
        buckets = to_struct_array(
            home=first_seen.doc_ids[selected[bucket_starts]],
            # Upper bound on the overlap with any document that shares no rarer shingle's list.
            reach=self.sizes[bucket_rows]
            - (ranks[bucket_starts] if self.full_sets else 0),
            values=to_list_array(hashes[selected].view(np.int64), n_lists),
        )
        n_buckets = np.bincount(bucket_rows, minlength=len(self.sets))
        return pa.table(
            {
                "doc_id": pa.array(self.block.doc_ids, mask=~self.block.has_id),
                "n_shingles": self.sizes,
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in self.sets],
                "text": pc.if_else(n_buckets > 0, self.block.texts.to_arrow(), None),
                "homes": to_list_array(buckets, n_buckets),
            }
        )
