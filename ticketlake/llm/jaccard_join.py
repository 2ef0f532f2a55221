"""Self-join a corpus on the Jaccard similarity of word shingles.

Spark partitions documents by the top levels of the LSH forest, and tasks search individual blocks:

1. Documents with identical shingle sets are deduplicated, with the lowest id as representative.
2. Grouping labels by prefix (``trunk``) gives the buckets that a document shares with others. The
   largest is its *home bucket*. Large home buckets are split into blocks.
3. A document probes the blocks that it shares a bucket with, if they rank above its own. Each
   candidate pair is thus compared exactly once, however many trees it collides in, and little text
   is shuffled.
4. A task indexes its block, queries it for each indexed and probing document, and verifies the
   candidates on their shingles. It emits link counts, and just enough links to preserve the
   connected components.

A cluster is never expanded into all its pairs. Exact link counts still need one comparison per
near-duplicate pair, so a large cluster is tiled over a grid of tasks with bounded work each.
Clustering alone needs no counts: ``find_jaccard_clusters`` skips pairs known to be connected.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ticketlake.llm.corpus import (
    document_id,
    identity,
    alias_columns,
    unique_column_name,
    valid_utf8_text,
)
from ticketlake.llm.lsh_forest import (
    SUBTREE_BITS,
    BlockIndex,
    LshForest,
    DocumentSignature,
)
from ticketlake.llm.texts import chunks, text_udf
from ticketlake.operators.components import connected_components
from ticketlake.operators.skew import salted_join
from ticketlake.sources.scratch import materialize_and_clean_up, materialize

# When sizing blocks, each document counts as at least this many shingles.
_MIN_LOAD = 512
_BLOCK_KEY_COLUMNS = ("home", "block")
_SIGNATURE_TYPE = pa.struct(
    [
        ("fingerprint", pa.binary()),
        ("size", pa.int64()),
        ("labels", pa.list_(pa.int64())),
    ]
)
_MATCH_RESULT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "partner", "links")]
)


def jaccard_join(
    docs: DataFrame, forest: LshForest = LshForest(), block_documents: int = 512
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents linked to it, including exact duplicates. ``class_id`` is
    the lowest id in its cluster (connected component). A text without words has no links. Rows
    sharing an id are one document; if their texts differ, the one with the lowest hash is used.
    Rows with a null id get a surrogate id, and an empty input returns no rows.

    ``block_documents`` is the block size, measured in short documents. It bounds task memory and
    does not affect the result.
    """
    fingerprints, shingle_sets = _deduplicate_shingle_sets(docs, forest)
    doc_blocks = _assign_blocks(_assign_home_buckets(shingle_sets), block_documents)
    tile_entries = _assign_tiles(
        doc_blocks, _build_all_probes(doc_blocks), block_documents
    )
    matches = _search(
        tile_entries, _fetch_representative_texts(docs, shingle_sets), forest
    )

    link_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return _assign_clusters(
        fingerprints, shingle_sets.join(link_counts, "doc_id", "left"), matches
    ).select("doc_id", "class_id", F.zeroifnull(n_links).alias("n_links"))


def find_jaccard_clusters(
    docs: DataFrame, forest: LshForest = LshForest(), block_documents: int = 512
) -> DataFrame:
    """Return each ``doc_id`` and its ``class_id``, at a cost linear in duplicate cluster size.

    In the first pass, each document in an oversized bucket probes a single block, which connects
    nearly all of a large cluster. Each such component becomes a home bucket that needs no internal
    comparisons, and the full search runs on all remaining candidates. The clusters are therefore
    identical to those of ``jaccard_join``.
    """
    fingerprints, shingle_sets = _deduplicate_shingle_sets(docs, forest)
    doc_buckets = _assign_home_buckets(shingle_sets)
    texts = materialize(
        _fetch_representative_texts(docs, shingle_sets).join(
            doc_buckets, "doc_id", "left_semi"
        )
    )

    hot_bucket_docs = _assign_blocks(
        doc_buckets.where(F.col("home.members") > block_documents), block_documents
    )
    components = _find_connected_components(
        _search(
            _assign_tiles(
                hot_bucket_docs, _sample_single_probe(hot_bucket_docs), block_documents
            ),
            texts,
            forest,
        )
    )

    doc_blocks = _assign_blocks(
        _rebucket_large_components(doc_buckets, components, block_documents),
        block_documents,
    )
    matches = _search(
        _assign_tiles(doc_blocks, _build_all_probes(doc_blocks), block_documents),
        texts,
        forest,
    )
    links = matches.select(components.columns).unionByName(components)
    return _assign_clusters(fingerprints, shingle_sets, links).select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep only the row with the lowest id in each cluster from ``find_jaccard_clusters``."""
    key_col = unique_column_name(docs, "key")
    duplicates = materialize_and_clean_up(
        lambda: find_jaccard_clusters(docs, forest).where("doc_id > class_id")
    )
    unique_docs = _deduplicate_by_key(docs.withColumn(key_col, document_id()), key_col)
    return unique_docs.join(
        duplicates.select(F.col("doc_id").alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


def _deduplicate_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Keep the lowest ``version`` row per ``key``. Joining on ``key`` needs no further shuffle."""
    rank_col = unique_column_name(docs, "place")
    row_hash = F.xxhash64(F.struct(docs["*"]).cast("string"))
    window = Window.partitionBy(key).orderBy(identity()["version"], row_hash)
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _compute_signatures(texts: pa.Array, forest: LshForest) -> pa.Array:
    signatures = [
        (hashlib.blake2b(shingles, digest_size=16).digest(), len(shingles), labels)
        for shingles, labels in forest.sign(texts)
    ]
    return pa.array(signatures, _SIGNATURE_TYPE)


def _deduplicate_shingle_sets(
    docs: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Return all fingerprints, and one representative per shingle set with its ``copies`` count."""
    signature_udf = text_udf(
        partial(_compute_signatures, forest=forest), _SIGNATURE_TYPE
    )
    row_signatures = docs.select(
        *alias_columns(identity()), signature_udf(valid_utf8_text()).alias("signature")
    )
    signatures = row_signatures.groupBy("doc_id").agg(
        F.min_by("signature", "version").alias("signature")
    )
    signatures = materialize(signatures.select("doc_id", "signature.*"))
    shingle_sets = (
        signatures.where(F.col("size") > 0)
        .groupBy("fingerprint", "size", "labels")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    return signatures.select("doc_id", "fingerprint"), materialize(shingle_sets)


def _fetch_representative_texts(docs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return the ``text`` and ``copies`` of each shingle set's representative document."""
    texts = _deduplicate_by_key(
        docs.select(document_id().alias("doc_id"), "text"), "doc_id"
    )
    return texts.join(shingle_sets.select("doc_id", "copies"), "doc_id")


def _find_connected_components(matches: DataFrame) -> DataFrame:
    """Map each non-root document to the lowest id in its connected component, as ``partner``."""
    components = connected_components(
        matches.dropna(subset="partner"), "doc_id", "partner"
    )
    return components.select(
        F.col("node").alias("doc_id"), F.col("component").alias("partner")
    )


def _assign_clusters(
    fingerprints: DataFrame, shingle_sets: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add each document's ``class_id`` along with the columns of its shingle set."""
    clusters = shingle_sets.join(_find_connected_components(matches), "doc_id", "left")
    clusters = clusters.withColumn("class_id", F.coalesce("partner", "doc_id")).drop(
        "doc_id"
    )
    clustered_docs = salted_join(
        fingerprints, clusters, ["fingerprint"], spread_by="doc_id"
    )
    return clustered_docs.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _assign_home_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return the ``load``, shared ``trunks`` and ``home`` of each document that shares a bucket."""
    load = F.greatest("size", F.lit(_MIN_LOAD)).alias("load")
    entries = shingle_sets.select("doc_id", load, F.explode("labels").alias("trunk"))
    entries = entries.withColumn("trunk", F.shiftright("trunk", SUBTREE_BITS))
    bucket_sizes = entries.groupBy("trunk").agg(F.count("*").alias("members"))
    shared_buckets = materialize(bucket_sizes.where(F.col("members") > 1))
    bucket_rank = _build_bucket_rank("trunk", connected=False)
    return materialize(
        salted_join(entries, shared_buckets, ["trunk"], spread_by="doc_id", how="inner")
        .groupBy("doc_id", "load")
        .agg(F.max(bucket_rank).alias("home"), F.collect_list("trunk").alias("trunks"))
    )


def _build_bucket_rank(key: str, connected: bool) -> Column:
    """Build a sort key that ranks buckets by size, with ``connected`` buckets above all others."""
    return F.struct(
        F.lit(connected).alias("connected"), "members", F.col(key).alias("key")
    )


def _rebucket_large_components(
    doc_buckets: DataFrame, components: DataFrame, block_documents: int
) -> DataFrame:
    """Move each component with more documents than a block into its own home bucket."""
    sizes = components.groupBy("partner").agg(F.count("*").alias("members"))
    large_components = sizes.where(F.col("members") >= block_documents)
    large_components = large_components.select(
        "partner", _build_bucket_rank("partner", connected=True).alias("group")
    )
    doc_components = doc_buckets.join(components, "doc_id", "left")
    doc_components = doc_components.withColumn(
        "partner", F.coalesce("partner", "doc_id")
    )
    rebucketed = salted_join(
        doc_components,
        large_components,
        ["partner"],
        spread_by="doc_id",
        like=components,
    )
    return rebucketed.withColumn("home", F.coalesce("group", "home")).select(
        doc_buckets.columns
    )


def _required_block_count(block_documents: int) -> Column:
    """Return an aggregate expression for the number of blocks that a group of documents needs."""
    return F.least(F.ceil(F.sum("load") / (block_documents * _MIN_LOAD)), F.count("*"))


def _assign_blocks(doc_buckets: DataFrame, block_documents: int) -> DataFrame:
    """Hash each document to a ``block`` within its home bucket."""
    block_counts = doc_buckets.groupBy("home").agg(
        _required_block_count(block_documents).alias("blocks")
    )
    with_counts = salted_join(
        doc_buckets, block_counts, ["home"], spread_by="doc_id", how="inner"
    )
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    return materialize(with_counts.withColumn("block", block).drop("blocks"))


def _find_candidate_buckets(doc_blocks: DataFrame) -> DataFrame:
    """Return the block range per document and ``host`` bucket ranked at or above its home."""
    entries = doc_blocks.withColumn("trunk", F.explode("trunks")).drop("trunks")
    block_ranges = entries.groupBy("trunk", F.col("home").alias("host")).agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    # Each host is at least as large as the bucket or a block, so large buckets have few hosts.
    hosts = block_ranges.groupBy("trunk").agg(
        F.collect_list(F.struct("host", "first", "last")).alias("hosts")
    )
    candidate_buckets = F.filter("hosts", lambda entry: entry.host >= F.col("home"))
    return (
        salted_join(
            entries, materialize(hosts), ["trunk"], spread_by="doc_id", how="inner"
        )
        .select("doc_id", "load", *_BLOCK_KEY_COLUMNS, F.inline(candidate_buckets))
        .groupBy("doc_id", "load", *_BLOCK_KEY_COLUMNS, "host")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _build_all_probes(doc_blocks: DataFrame) -> DataFrame:
    """Pair each document with every higher-ranked block that may contain a candidate to compare."""
    is_other_bucket = F.col("host") != F.col("home")
    return (
        _find_candidate_buckets(doc_blocks)
        .where(is_other_bucket | ~F.col("home.connected"))
        .withColumn("visited", F.explode(F.sequence("first", "last")))
        .where(is_other_bucket | (F.col("visited") > F.col("block")))
        .select(
            "doc_id",
            "load",
            F.col("host").alias("home"),
            F.col("visited").alias("block"),
        )
    )


def _sample_single_probe(doc_blocks: DataFrame) -> DataFrame:
    """Pair each document with one block of its top-ranked candidate bucket, chosen by id hash."""
    block_offset = F.pmod(
        F.xxhash64("doc_id", "host"), F.col("last") - F.col("first") + 1
    )
    probe = F.struct(
        F.col("host").alias("home"), (F.col("first") + block_offset).alias("block")
    )
    top_probes = (
        _find_candidate_buckets(doc_blocks)
        .groupBy("doc_id", "load")
        .agg(F.max(probe).alias("visit"))
    )
    return top_probes.select("doc_id", "load", "visit.*")


def _assign_tiles(
    doc_blocks: DataFrame, probes: DataFrame, block_documents: int
) -> DataFrame:
    """Return one row per document and ``tile``, flagged as build side, probe side or both.

    A block's probes are partitioned into block-sized lanes, and a tile is one lane of one block.
    The block's own documents form the build side (``resides``) and are replicated to every lane.
    They also probe each other (``asks``) in the first lane, unless they are already connected.
    """

    def build_tile_entries(
        df: DataFrame, lane: Column, is_build: bool, is_probe: Column
    ) -> DataFrame:
        tile = F.array(
            F.col("home.connected").cast("bigint"), "home.key", "block", "lane"
        )
        entry_columns = {"tile": tile, "resides": F.lit(is_build), "asks": is_probe}
        return df.withColumn("lane", lane).select(
            "doc_id", *alias_columns(entry_columns)
        )

    probes = materialize(probes)
    lane_counts = probes.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        _required_block_count(block_documents).alias("lanes")
    )
    probe_side = salted_join(
        probes, lane_counts, _BLOCK_KEY_COLUMNS, spread_by="doc_id", how="inner"
    )
    probe_lane = F.pmod(F.xxhash64("doc_id", "block"), "lanes")
    needs_self_join = ~F.col("home.connected")
    build_side = doc_blocks.join(lane_counts, list(_BLOCK_KEY_COLUMNS), "left").where(
        needs_self_join | F.isnotnull("lanes")
    )
    all_lanes = F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
    return materialize(
        build_tile_entries(
            build_side,
            all_lanes,
            is_build=True,
            is_probe=needs_self_join & (F.col("lane") == 0),
        ).unionByName(
            build_tile_entries(
                probe_side, probe_lane, is_build=False, is_probe=F.lit(True)
            )
        )
    )


def _search(seats: DataFrame, texts: DataFrame, forest: LshForest) -> DataFrame:
    """Shuffle texts to their assigned tiles and return ``links`` counts and ``partner`` links."""
    return materialize(
        seats.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("resides"), "doc_id")
        .select(
            "tile",
            "resides",
            "asks",
            "doc_id",
            "copies",
            valid_utf8_text().alias("text"),
        )
        .mapInArrow(
            partial(_search_tiles, forest=forest), from_arrow_type(_MATCH_RESULT_TYPE)
        )
    )


class _TileEntry(NamedTuple):
    tile: list[int]
    resides: bool
    asks: bool
    doc_id: int
    copies: int
    signed: DocumentSignature


def _search_tiles(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Search each tile in turn. Build-side rows must come first; probe-side rows are streamed."""

    def iter_entries() -> Iterator[_TileEntry]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                *metadata, texts = batch[chunk].columns
                yield from map(
                    _TileEntry, *(c.to_pylist() for c in metadata), forest.sign(texts)
                )

    tiles = groupby(iter_entries(), key=lambda entry: entry.tile)
    matches = chain.from_iterable(_search_tile(tile, forest) for _, tile in tiles)
    while output_rows := list(islice(matches, 10_000)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(output_rows, _MATCH_RESULT_TYPE)
        )


def _search_tile(
    seats: Iterable[_TileEntry], forest: LshForest
) -> Iterator[tuple[int, int | None, int]]:
    """Yield per-document link counts for one tile, and the links that merge two components."""
    sides = groupby(seats, key=lambda entry: entry.resides)
    is_build, first_side = next(sides)
    if not is_build:
        return
    build_side = list(first_side)
    index = BlockIndex(forest, [entry.signed for entry in build_side])
    copies = np.array([entry.copies for entry in build_side])
    link_counts = np.zeros_like(copies)
    components = np.arange(len(build_side))

    for position, entry in enumerate(chain(build_side, next(sides, (False, []))[1])):
        if (
            not entry.asks
            or not position
            or not len(matches := index.partners(entry.signed, position))
        ):
            continue
        link_counts[matches] += entry.copies
        yield entry.doc_id, None, int(copies[matches].sum())
        matched_roots = list(set(components[matches].tolist()))
        yield from (
            (entry.doc_id, build_side[root].doc_id, 0) for root in matched_roots
        )
        if entry.resides or len(matched_roots) > 1:
            components[np.isin(components, [*matched_roots, position])] = min(
                matched_roots
            )
    yield from (
        (entry.doc_id, None, int(n)) for entry, n in zip(build_side, link_counts) if n
    )
