"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Relations between sets are used to prune work at two levels (Wang, Qin, Lin, Zhang and Chang,
"Leveraging Set Relations in Exact Set Similarity Join", 2017).

*Index level.* With tokens sorted rarest first, a token's position in a set bounds its *reach*: the
size of the largest match for which it can be the first common token. Each posting list is split
into blocks of related, similarly sized sets, and a probe only visits blocks within both reaches.

*Answer level.* Related sets are batched into *packs*, and each set's overlaps are computed
incrementally from the previous set's (see `set_probing`). When only connected components are
needed, sets in a hot posting list that are similar to its pivot (`head`) are assigned to the
pivot's cluster (`family`) and are connected transitively. A large group of near-duplicates
therefore costs one comparison per member instead of one per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from quaystar.llm.corpus import (
    Columns,
    Keep,
    join_salted,
    map_partitions,
    deduplicate_by_id,
    exclude_ids,
    working_tables,
)
from quaystar.llm.set_probing import Pack, find_similar_sets, find_spanning_links
from quaystar.llm.shingle_sets import SHINGLE_WORDS, build_weighted_sets
from quaystar.operators.components import connected_components
from quaystar.operators.joins import (
    KEY_ROWS,
    Lookup,
    join_dimension,
    key_row_count,
    union_all,
)
from quaystar.runtime import materialize

# Set sizes within one block of a posting list differ by at most this factor.
BLOCK_SIZE_RATIO = 1.06
PACK_TOKENS = 200_000
# Sets still in a hot posting list after this many pivot rounds are compared pack by pack.
HEADS_TRIED = 3


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have at least `percent`% Jaccard similarity.

    Null and empty texts never match, and long texts are not truncated. Rows are deduplicated with
    `deduplicate_by_id`, empty input gives empty output, and other columns are ignored. `pack_sets`
    is the approximate maximum number of sets a task compares at once and only affects the plan.
    """

    percent: int = 80
    width: int = SHINGLE_WORDS
    pack_sets: int = 500

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1 or self.pack_sets < 1:
            raise ValueError(
                f"percent must lie in 1..100, and sizes be positive: {self}"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `n_shingles`, `component_id` and `component_size` for each `doc_id`.

        `component_id` is the smallest id in the document's connected component.
        """
        with working_tables(docs.sparkSession) as persist:
            sets = persist(build_weighted_sets(deduplicate_by_id(docs), self.width))
            duplicates = persist(_find_duplicate_sets(sets))
            distinct_sets = self._with_families(
                self._linkable(sets, duplicates), persist
            )
            family_edges = distinct_sets.select("doc_id", "family").dropna()
            components = self._components(
                distinct_sets, [duplicates, family_edges], persist
            )
            return materialize(
                sets.join(components, col("doc_id") == col("node"), "left").select(
                    "doc_id",
                    col("size").alias("n_shingles"),
                    coalesce("component", "doc_id").alias("component_id"),
                    coalesce("component_size", lit(1)).alias("component_size"),
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, with all its columns."""
        return exclude_ids(docs, self.classes(docs).filter("doc_id != component_id"))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and the documents with duplicate sets.

        Pairs are `a` < `b` with their `overlap` and `jaccard`; each set is identified by its
        smallest id. The second DataFrame maps each duplicate `doc_id` to that `representative`.
        """
        with working_tables(docs.sparkSession) as persist:
            sets = persist(build_weighted_sets(deduplicate_by_id(docs), self.width))
            duplicates = materialize(_find_duplicate_sets(sets))
            tiles = self._tiles(self._linkable(sets, duplicates), persist)
            schema = "a long, b long, overlap long, jaccard double"
            return materialize(map_partitions(tiles, self._list, schema)), duplicates

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return `n_links` for each `doc_id`: the number of other sets similar to its own.

        Links are counted within each task and never materialized. Unlike `classes`, this requires
        a pairwise comparison of all near-duplicates in a group.
        """
        with working_tables(docs.sparkSession) as persist:
            sets = persist(build_weighted_sets(deduplicate_by_id(docs), self.width))
            duplicates = persist(_find_duplicate_sets(sets))
            tiles = self._tiles(self._linkable(sets, duplicates), persist)
            counts = map_partitions(
                tiles, self._count, "representative long, links long"
            )
            totals = persist(
                counts.groupBy("representative").agg(F.sum("links").alias("n_links"))
            )
            representatives = sets.join(duplicates, "doc_id", "left").select(
                "doc_id", coalesce("representative", "doc_id").alias("representative")
            )
            doc_counts = join_dimension(representatives, totals, ["representative"])
            return materialize(doc_counts.select("doc_id", "n_links").fillna(0))

    def _components(
        self, sets: DataFrame, known_edges: list[DataFrame], persist: Keep
    ) -> DataFrame:
        """Compute connected components over the links between `sets` plus `known_edges`."""
        edges = map_partitions(
            self._tiles(sets, persist), self._connect, "a long, b long"
        )
        return connected_components(
            union_all(df.toDF("a", "b") for df in (edges, *known_edges))
        )

    def _linkable(self, sets: DataFrame, duplicates: DataFrame) -> DataFrame:
        """Return the distinct sets that share enough shingles with the corpus to possibly match."""
        eligible = sets.filter(
            100 * col("shared") >= self.percent * greatest("size", lit(1))
        )
        return eligible.join(duplicates, "doc_id", "anti").withColumn(
            "family", lit(None).cast("long")
        )

    def _entries(self, sets: DataFrame, id_col: str) -> DataFrame:
        """Build the postings (`id_col`, `size`, `token`, `reach`) for the prefix of each set."""

        def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                pack = Pack.of(batch["member"])
                set_indices = pack.owners()
                reaches = pack.reaches(self.percent)
                in_prefix = 100 * reaches >= self.percent * pack.sizes[set_indices]
                yield {
                    id_col: batch[id_col].take(set_indices[in_prefix]),
                    "size": pack.sizes[set_indices[in_prefix]],
                    "token": pack.tokens[in_prefix],
                    "reach": reaches[in_prefix],
                }

        members = sets.select(id_col, _member_struct().alias("member"))
        return map_partitions(
            members, emit_postings, f"{id_col} long, size long, token long, reach long"
        )

    def _with_families(self, sets: DataFrame, persist: Keep) -> DataFrame:
        """Pre-cluster the sets in hot posting lists, setting `family` to a connected set's id."""
        clustered = sets = persist(sets)
        for _ in range(HEADS_TRIED):
            postings = self._entries(clustered.filter(isnull("family")), "doc_id")
            pivot = F.min(struct(-col("reach") / col("size"), "doc_id")).alias("head")
            token_stats = postings.groupBy("token").agg(pivot, key_row_count())
            hot_tokens = Lookup(
                token_stats.filter(col(KEY_ROWS) > self.pack_sets), ["token"]
            )
            if hot_tokens.table.isEmpty():
                break
            candidates = hot_tokens.attach(postings).filter(isnotnull("head"))
            doc_pivots = persist(
                candidates.groupBy("doc_id").agg(F.min("head")["doc_id"].alias("head"))
            )
            clustered = persist(self._follow_heads(clustered, doc_pivots))
        return (
            sets
            if clustered is sets
            else persist(self._merge_families(clustered, persist))
        )

    def _follow_heads(self, sets: DataFrame, doc_pivots: DataFrame) -> DataFrame:
        """Set each document's `family` to its `head` in `doc_pivots` if the two are similar."""
        pivots = sets.select("doc_id", "size", "tokens").toDF(
            "head", "head_size", "head_tokens"
        )
        overlap = aggregate(
            array_except("tokens", "head_tokens"),
            col("shared"),
            lambda acc, token: acc
            - col("weights")[array_position("tokens", token) - 1],
        )
        is_similar = (100 + self.percent) * overlap >= self.percent * expr(
            "size + head_size"
        )
        return (
            sets.join(
                join_salted(doc_pivots, pivots, ["head"], "doc_id"), "doc_id", "left"
            )
            .withColumn("family", coalesce("family", when(is_similar, col("head"))))
            .select(sets.columns)
        )

    def _merge_families(self, sets: DataFrame, persist: Keep) -> DataFrame:
        """Self-join the pivots and propagate each pivot's component id to its family."""
        pivot_ids = sets.select(col("family").alias("doc_id")).distinct()
        pivots = persist(sets.join(pivot_ids, "doc_id", "semi"))
        if len(pivots.select("doc_id").take(2)) < 2:
            return sets
        node = coalesce("family", "doc_id").alias("node")
        unclustered = pivots.withColumn("family", lit(None).cast("long"))
        merged = self._components(unclustered, [pivots.select("doc_id", node)], persist)
        merged = persist(merged.select("node", col("component").alias("family")))
        return join_dimension(
            sets.select("*", node).drop("family"), merged, ["node"]
        ).drop("node")

    def _tiles(self, sets: DataFrame, persist: Keep) -> DataFrame:
        """Return the candidate pairs of packs (`probes`, `indexed`) that may contain a match.

        `indexed` is null when a pack is compared with itself. Packs of the same family are not
        compared.
        """
        sets = sets.withColumn("home", _locality_key())
        packs = persist(self._packs(sets))
        unclustered = packs.filter("NOT is_family")
        key_pairs = (
            self._meeting_homes(sets, persist)
            .union(unclustered.select("home", "home"))
            .distinct()
        )
        pack_ids = packs.select("home", "pack")
        probe_targets = join_salted(pack_ids, key_pairs, ["home"], "pack")
        pack_pairs = persist(
            join_salted(
                probe_targets, pack_ids.toDF("other", "partner"), ["other"], "pack"
            )
            .filter("home != other OR pack < partner")
            .select("pack", "partner")
        )

        def join_members(join_key: str, salt_col: str, output_col: str) -> DataFrame:
            members = packs.select("pack", "members").toDF(join_key, output_col)
            return join_salted(pack_pairs, members, [join_key], salt_col)

        probes = join_members("pack", "partner", "probes")
        indexed = join_members("partner", "pack", "indexed")
        cross_tiles = probes.join(indexed, ["pack", "partner"]).select(
            "probes", "indexed"
        )
        return union_all(
            [cross_tiles, unclustered.select(col("members").alias("probes"))]
        )

    def _packs(self, sets: DataFrame) -> DataFrame:
        """Hash-partition the sets of each locality key (`home`) into packs of `members`.

        The number of packs scales with the key's set and token counts.
        """
        load = greatest(
            count("*") / self.pack_sets, F.sum(F.size("tokens")) / PACK_TOKENS
        )
        hot_keys = (
            sets.groupBy("home")
            .agg(ceil(load).alias("slots"), key_row_count())
            .filter("slots > 1")
        )
        slot = pmod(xxhash64("doc_id"), coalesce("slots", lit(1))).alias("slot")
        return (
            Lookup(hot_keys, ["home"])
            .attach(sets)
            .groupBy("home", slot)
            .agg(
                F.min("doc_id").alias("pack"),
                every(isnotnull("family")).alias("is_family"),
                collect_list(_member_struct()).alias("members"),
            )
        )

    def _meeting_homes(self, sets: DataFrame, persist: Keep) -> DataFrame:
        """Return key pairs `home` < `other` whose blocks share a token within both reaches."""
        blocks = persist(
            self._entries(sets, "home")
            .groupBy("token", _size_class(col("size")).alias("size_class"), "home")
            .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        )
        # Only the smaller set of a pair is indexed, so its reach must be at least its own size.
        indexed = blocks.filter("reach >= size").toDF(
            "token", "size_class", "other", "other_size", "other_reach"
        )
        min_class = _size_class(ceil(col("size") * self.percent / 100))
        max_class = least("size_class", _size_class(col("reach")))
        probes = blocks.withColumn(
            "size_class", explode(sequence(min_class, max_class))
        )
        return (
            join_salted(probes, indexed, ["token", "size_class"], "home")
            .filter("home != other AND other_size <= reach AND size <= other_reach")
            .selectExpr("least(home, other) AS home", "greatest(home, other) AS other")
        )

    def _connect(self, tiles: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in tiles:
            tile_links = (
                find_spanning_links(*tile, self.percent)
                for tile in _unpack_tiles(batch)
            )
            links = list(chain.from_iterable(tile_links))
            yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    def _count(self, tiles: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for probes, indexed in chain.from_iterable(map(_unpack_tiles, tiles)):
            probe_counts = np.zeros_like(probes.sizes)
            indexed_counts = np.zeros_like(indexed.sizes)
            for probe, matches, _ in find_similar_sets(probes, indexed, self.percent):
                probe_counts[probe] = len(matches)
                indexed_counts[matches] += 1
            doc_ids = np.append(probes.doc_ids, indexed.doc_ids)
            yield {
                "representative": doc_ids,
                "links": np.append(probe_counts, indexed_counts),
            }

    def _list(self, tiles: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for probes, indexed in chain.from_iterable(map(_unpack_tiles, tiles)):
            for probe, matches, overlaps in find_similar_sets(
                probes, indexed, self.percent
            ):
                union_sizes = probes.sizes[probe] + indexed.sizes[matches] - overlaps
                yield {
                    "a": np.minimum(probes.doc_ids[probe], indexed.doc_ids[matches]),
                    "b": np.maximum(probes.doc_ids[probe], indexed.doc_ids[matches]),
                    "overlap": overlaps,
                    "jaccard": overlaps / union_sizes,
                }


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to its `representative`, the smallest id with the same set."""
    fully_shared = sets.filter("shared = size AND size > 0").select(
        "doc_id", get("tokens", 0).alias("rarest"), xxhash64("tokens").alias("digest")
    )
    keys = ["rarest", "digest"]
    groups = fully_shared.groupBy(keys).agg(
        F.min("doc_id").alias("representative"), key_row_count()
    )
    joined = Lookup(groups.filter(col(KEY_ROWS) > 1), keys).attach(fully_shared)
    return joined.filter("doc_id != representative").select("doc_id", "representative")


def _member_struct() -> Column:
    family = coalesce("family", "doc_id").alias("family")
    return struct("doc_id", family, "size", "tokens", "weights")


def _locality_key() -> Column:
    """Return a negative hash of the set's family, or a weighted MinHash if it has no family.

    Similar sets usually share a key. This is only an optimization and does not affect the results.
    """

    def sample_exponential(token: Column, weight: Column) -> Column:
        uniform = (pmod(token, 1 << 32) + 1) / (1 << 32)
        return struct((-ln(uniform) / weight).alias("time"), token.alias("token"))

    family_hash = xxhash64("family").bitwiseOR(-(1 << 63))
    min_hash = array_min(zip_with("tokens", "weights", sample_exponential))["token"]
    return when(isnull("family"), min_hash).otherwise(family_hash)


def _size_class(size: Column) -> Column:
    return floor(ln(size) / math.log(BLOCK_SIZE_RATIO))


def _unpack_tiles(tiles: pa.RecordBatch) -> Iterator[tuple[Pack, Pack]]:
    """Yield the two packs of each tile. The one with fewer sets comes first, as the probe side."""
    for tile in zip(tiles["probes"], tiles["indexed"]):
        sides = sorted((side.values for side in tile if side.is_valid), key=len)
        packs = list(map(Pack.of, sides))
        yield packs[0], packs[-1]
