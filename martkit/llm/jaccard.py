"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents that have identical shingle sets.
2. Prune sets that have too many unique shingles to match any other set.
3. Use prefix filtering to assign each remaining set to a few blocks, so that matching sets share
   at least one block.
4. Split large blocks into tiles. For each tile pair, index its sets and run a T-occurrence search
   for each one. Emit link counts and a spanning forest rather than the matching pairs.
5. Merge the forests with union-find.

No step introduces false negatives. Shingles and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.batches import (
    document_key,
    select_key_and_text,
    map_arrow_batches,
    slice_batches,
)
from martkit.llm.components import replace_with_roots, union_find
from martkit.llm.divide_skip import InvertedIndex
from martkit.llm.ragged import RaggedArray
from martkit.llm.staging import store
from martkit.llm.texts import hash_word_shingles
from martkit.operators.joins import prefilter_by_hash
from martkit.sources.scratch import release_materialized

_TILE_SHINGLES = 1 << 19

# Probe shingles are the largest shuffle, so process them in multiple passes to limit disk usage.
_PROBE_PASSES = 2


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_tile: int = 200,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle. Two rows are linked if their similarity is at
    least ``threshold``, compared as exact fractions. ``component_id`` is the minimum ``doc_id`` in
    the connected component, and ``n_links`` is the number of other rows directly linked to the row.

    Null texts and texts without words have no shingles or links. Duplicate rows link to each other.
    A null id is used as ``component_id`` only if the component has no other id. Empty input returns
    no rows. Each task holds two tiles of about ``sets_per_tile`` sets, or fewer for large sets.
    """
    doc_sets, clusters = _cluster_documents(
        docs, shingle_words, threshold, sets_per_tile
    )
    return doc_sets.join(clusters, "set_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_tile: int = 200,
) -> DataFrame:
    """Keep one row per component found by ``jaccard_components``, preserving all columns.

    The row with the minimum ``doc_id`` is kept, with ties broken by hash. Rows without words belong
    to no component and are all kept.
    """
    doc_sets, clusters = _cluster_documents(
        docs, shingle_words, threshold, sets_per_tile
    )
    linked_docs = doc_sets.join(clusters.where("n_links > 0"), "set_id").selectExpr(
        "struct(doc_id, text_hash) AS key",
        "first.doc_id <=> doc_id AND first.text_hash = text_hash AS stays",
    )
    duplicate_keys = (
        linked_docs.groupBy("key", "stays").count().where("NOT stays OR count > 1")
    )
    duplicate_keys = store(duplicate_keys.drop("count"))
    release_materialized(doc_sets, clusters)
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti").select("row")
    tied_keys = duplicate_keys.where("stays")
    if not tied_keys.isEmpty():
        tied_rows = keyed_docs.join(tied_keys, "key", "left_semi").groupBy("key")
        deduplicated = deduplicated.union(
            tied_rows.agg(F.expr("min_by(row, xxhash64(string(row)))")).drop("key")
        )
    return deduplicated.select("row.*")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: float, sets_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_id``, and each set's ``n_links`` and component representative ``first``."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    docs = select_key_and_text(docs)
    summaries = store(_summarize_shingle_sets(docs, shingle_words, min_jaccard))
    doc_sets = store(summaries.drop("probes"))
    first_doc = F.expr(
        "min(struct(doc_id IS NULL AS is_last, doc_id, text_hash)) AS first"
    )
    sets = doc_sets.where("n_shingles > 0").groupBy("set_id", "n_shingles")
    sets = store(sets.agg(F.count("*").alias("copies"), first_doc))

    candidates = _filter_candidate_sets(summaries, sets, min_jaccard)
    release_materialized(summaries)
    shingled = store(_with_shingles(docs, candidates, shingle_words))
    forest = store(
        _find_links_in_blocks(
            _with_blocking_keys(shingled, min_jaccard), min_jaccard, sets_per_tile
        )
    )
    roots = union_find(forest.selectExpr("set_id AS a", "root AS b").where("a != b"))

    link_counts = forest.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets_with_roots = replace_with_roots(
        sets.withColumn("root", F.col("set_id")), "root", roots
    )
    representatives = store(
        sets_with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    clusters = (
        sets_with_roots.drop("first")
        .join(link_counts, "set_id", "left")
        .join(representatives, "root")
    )
    clusters = store(
        clusters.selectExpr(
            "set_id", "first", "copies - 1 + zeroifnull(n_links) AS n_links"
        )
    )
    release_materialized(sets, candidates, shingled, forest, roots, representatives)
    return doc_sets, clusters


def _max_missing_shingles(min_jaccard: Fraction) -> str:
    """Return a SQL expression for how many of a set's shingles a matching set may lack."""
    return f"(n_shingles * {min_jaccard.denominator - min_jaccard.numerator}) DIV {min_jaccard.denominator}"


def _summarize_shingle_sets(
    docs: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return each row's set id, set size and ``probes``, its shingles within a fixed hash range.

    The range covers the fraction that a matching set may lack plus another 20% of the hash space,
    which is enough to prune most sets that have no match. It does not affect the final result.
    """
    max_probe_hash = int(min(1 - min_jaccard + Fraction(1, 5), 1) * (2**64 - 1)) - 2**63

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = hash_word_shingles(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "set_id": sets.sums(),
                    "n_shingles": sets.lengths(),
                    "probes": sets.where(sets.values <= max_probe_hash).to_list(),
                }
            )

    schema = (
        "doc_id long, text_hash long, set_id long, n_shingles long, probes array<long>"
    )
    return map_arrow_batches(docs, summarize_batches, schema)


def _filter_candidate_sets(
    summaries: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Drop sets that have more unique probe shingles than a matching set may lack."""
    probes = summaries.select("set_id", F.explode("probes").alias("shingle"))
    partial_counts = []
    for pass_idx in range(_PROBE_PASSES):
        shingle_stats = probes.where(
            F.pmod("shingle", _PROBE_PASSES) == pass_idx
        ).groupBy("shingle")
        shingle_stats = shingle_stats.agg(
            F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
        )
        partial_counts.append(
            store(shingle_stats.where("set_id = last").groupBy("set_id").count())
        )
    unique_counts = (
        reduce(DataFrame.union, partial_counts)
        .groupBy("set_id")
        .agg(F.sum("count").alias("own"))
    )
    candidates = sets.join(unique_counts, "set_id", "left").where(
        f"zeroifnull(own) <= {_max_missing_shingles(min_jaccard)}"
    )
    candidates = store(candidates.select("first.text_hash", "copies"))
    release_materialized(*partial_counts)
    return candidates


def _with_shingles(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = hash_word_shingles(batch["text"], shingle_words)
            columns = [sets.sums(), batch["copies"], sets.lengths(), sets.to_list()]
            yield pa.record_batch(
                columns, ["set_id", "copies", "n_shingles", "shingles"]
            )

    texts = prefilter_by_hash(
        docs.drop("doc_id"), candidates, "text_hash"
    ).dropDuplicates(["text_hash"])
    schema = "set_id long, copies long, n_shingles long, shingles array<long>"
    return map_arrow_batches(
        texts.join(candidates, "text_hash"), shingle_batches, schema
    )


def _with_blocking_keys(shingled: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Add a ``blocks`` column with each set's blocking keys, computed by prefix filtering.

    With shingles ordered rarest first, matching sets share at least one of their first
    ``_max_missing_shingles + 1`` shingles. A shingle's blocking key is the minimum ``set_id`` that
    contains it, so the many shingles shared by near-duplicates map to one block instead of many.
    """
    postings = shingled.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.count("*").alias("holders"), F.min("set_id").alias("block")
    )
    shared_shingles = store(shingle_stats.where("holders > 1"))
    groups = postings.join(shared_shingles, "shingle").groupBy(
        "set_id", "n_shingles", "holders", "block"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("block")
    )
    num_rarer = F.col("n_shingles") - F.sum("count").over(frequency_window)
    prefixes = (
        groups.count()
        .withColumn("rarer", num_rarer)
        .where(f"rarer <= {_max_missing_shingles(min_jaccard)}")
    )
    blocking_keys = store(
        prefixes.groupBy("set_id").agg(F.collect_set("block").alias("blocks"))
    )
    release_materialized(shared_shingles)
    return shingled.join(blocking_keys, "set_id")


def _find_links_in_blocks(
    sets: DataFrame, min_jaccard: Fraction, sets_per_tile: int
) -> DataFrame:
    members = sets.withColumn("block", F.explode("blocks"))
    num_tiles_expr = f"ceil(greatest(count(*) / {sets_per_tile}, sum(n_shingles) / {_TILE_SHINGLES}))"
    block_sizes = members.groupBy("block").agg(
        F.count("*").alias("sets"),
        F.expr(f"least({num_tiles_expr}, count(*)) AS tiles"),
    )
    members = members.join(store(block_sizes.where("sets > 1").drop("sets")), "block")
    members = members.selectExpr(
        "*", "pmod(set_id, tiles) AS tile", "explode(sequence(0, tiles - 1)) AS other"
    )
    members = members.selectExpr(
        "*", "least(tile, other) AS low", "greatest(tile, other) AS high"
    )

    def find_links(tile_pair: pa.Table) -> pa.Table:
        return _find_links_in_tile_pair(tile_pair, min_jaccard)

    tile_pairs = members.groupBy("block", "low", "high")
    return tile_pairs.applyInArrow(find_links, "set_id long, root long, n_links long")


def _find_links_in_tile_pair(tile_pair: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Find links between two tiles, or within one, and return each linked set's root and link count.

    A pair that shares several blocks is only evaluated in the lowest one, to avoid double counting.
    """
    sets, blocks = (
        _to_ragged(tile_pair[name].combine_chunks()) for name in ("shingles", "blocks")
    )
    lower_blocks = blocks.where(blocks.values < tile_pair["block"][0].as_py())
    lower_block_rows = lower_blocks.owners()
    tiles = tile_pair["tile"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    is_same_tile = tile_pair["low"][0] == tile_pair["high"][0]
    sizes = sets.lengths()
    row_indices = np.arange(len(sets))
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator

    index = None
    roots = row_indices.copy()
    link_counts = np.zeros(len(sets), np.int64)
    for query in row_indices[1:]:
        min_overlaps = -(
            -numerator * (sizes + sizes[query]) // (numerator + denominator)
        )
        eligible = (row_indices < query) & (
            min_overlaps <= np.minimum(sizes, sizes[query])
        )
        eligible &= is_same_tile | (tiles != tiles[query])
        if len(lower_blocks[query]):
            eligible[
                lower_block_rows[np.isin(lower_blocks.values, lower_blocks[query])]
            ] = False
        if not eligible.any():
            continue
        index = index or InvertedIndex(sets)
        matches = index.search(sets[query], min_overlaps, eligible)
        link_counts[matches] += copies[query]
        link_counts[query] += copies[matches].sum()
        is_merged_root = np.zeros(len(sets), bool)
        is_merged_root[roots[matches]] = True
        roots[is_merged_root[roots]] = query
    set_ids = tile_pair["set_id"].to_numpy()
    return pa.table(
        {"set_id": set_ids, "root": set_ids[roots], "n_links": link_counts}
    ).filter(link_counts > 0)


def _to_ragged(column: pa.ListArray) -> RaggedArray:
    return RaggedArray.of_lengths(
        column.flatten().to_numpy(), column.value_lengths().to_numpy()
    )
