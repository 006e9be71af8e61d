"""Exact self-join of documents on the Jaccard similarity of their word shingles, using PartEnum signatures.

1. Compute signatures (``shingles.PartEnum``) for each distinct text, or *node*. Prune signatures that occur only once,
   along with the few most frequent ones that each node can drop without losing a match.
2. Assign nodes that share a signature to the *cell* (candidate group) of the most central one. Any two similar nodes
   then share a cell, and near-duplicates with hundreds of common signatures are compared in only a few cells.
3. Verify each cell in one task, or in blocks of bounded size that each include its centre. Only links that merge two
   components are emitted, so time and output rows are linear in the size of a group of near-duplicates.
4. If the blocks of a cell yield multiple components, compare the nodes that could still match another component
   across block pairs. Candidates are never dropped because their cell is too large.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from gleanery.functions.columns import unique_column_name
from gleanery.llm import arrays
from gleanery.llm.components import connected_components
from gleanery.llm.corpus import (
    doc_id,
    top_row_per_group,
    text_digest,
    text_or_empty,
    workspace,
)
from gleanery.llm.exact_copies import distinct_texts
from gleanery.llm.shingles import PartEnum, JaccardVerifier, build_shingles
from gleanery.operators.sieve import BloomFilter
from gleanery.operators.skew import salted_join_groups, salted_join_lookup
from gleanery.storage import materialize

# Approximate maximum number of shingle sets per block, regardless of how small the sets are.
_SETS_PER_BLOCK = 512

_SearchFn = Callable[[JaccardVerifier, np.ndarray], Iterator[tuple[int, int]]]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. The threshold check uses integer arithmetic, so a pair
    exactly at the threshold is linked. A text that is null or has no words has an empty shingle set and is never
    linked. Other rows with identical text are linked regardless of their ids. ``block_shingles`` is the approximate
    maximum number of shingles compared in one task.
    """

    width: int = 5
    threshold: float = 0.8
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has one word at least, and the threshold lies above 0 and not above 1"
            )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id and component_size (in rows) for every row.

        component_id is the smallest doc_id in the row's connected component, including its own; null if all are null.
        """
        return _join_text_attributes(docs, self._labelled_texts(docs)).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, component_id) AS component_id",
            "if(n_shingles = 0, 1, component_size) AS component_size",
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping the full row with the smallest id (nulls last)."""
        duplicate_texts = self._labelled_texts(docs).filter(
            "n_shingles > 0 AND component_size > 1"
        )
        candidates, unique_docs = BloomFilter(duplicate_texts, "text_hash").split(
            docs, xxhash64(text_or_empty())
        )
        digest_col, copies_col, component_col = (
            unique_column_name(name, docs) for name in ("digest", "copies", "component")
        )
        labelled = salted_join_groups(
            candidates.withColumn(digest_col, text_digest()),
            duplicate_texts.select("digest", "copies", "component").toDF(
                digest_col, copies_col, component_col
            ),
            digest_col,
            copies_col,
            spread_by="doc_id",
            how="left",
        )
        labelled = materialize(
            labelled.select(
                struct(candidates["*"]).alias("row"), col(component_col).alias("label")
            )
        )
        members = labelled.filter("label IS NOT NULL").select(
            "row.*", col("label").alias(component_col)
        )
        representatives = top_row_per_group(
            members, docs.columns, col(component_col), rank=bitwise_not(doc_id())
        )
        return unique_docs.union(
            labelled.filter("label IS NULL").select("row.*")
        ).union(representatives)

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct texts as left_id and right_id: the smallest id of each text, sorted.

        Unlike ``components``, the output can grow quadratically with the size of a group of near-duplicates.
        """
        with workspace(docs.sparkSession) as persist:
            nodes, links = self._all_links(docs)
            for endpoint, other_endpoint in (("node", "other"), ("other", "node")):
                ids = nodes.select("node", "first_id").toDF(endpoint, f"{endpoint}_id")
                links = materialize(
                    salted_join_lookup(links, ids, endpoint, spread_by=other_endpoint)
                )
            sorted_ids = sort_array(array("node_id", "other_id"))
            return persist(
                links.select(
                    sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
                )
            )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, text_id (the id that represents its text in ``pairs``) and n_links for every row.

        n_links is the number of other rows directly linked to the row, including exact duplicates. Exact duplicates
        are counted without generating pairs, but links between distinct texts are as expensive as in ``pairs``.
        """
        with workspace(docs.sparkSession) as persist:
            nodes, links = self._all_links(docs)
            symmetric_links = links.union(links.select("other", "node"))
            weighted_links = salted_join_lookup(
                symmetric_links,
                nodes.selectExpr("node AS other", "copies"),
                "other",
                spread_by="node",
            )
            neighbour_counts = weighted_links.groupBy("node").agg(
                F.sum("copies").alias("partners")
            )
            nodes_with_counts = persist(nodes.join(neighbour_counts, "node", "left"))
        return _join_text_attributes(docs, nodes_with_counts).selectExpr(
            "doc_id",
            "first_id AS text_id",
            "if(n_shingles = 0, 0, copies - 1 + coalesce(partners, 0)) AS n_links",
        )

    def _all_links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all nodes and the distinct links (node, other) between them."""
        nodes, texts, members = self._candidates(docs)
        tiles = self._tiles(members.withColumn("is_core", lit(False)))
        return nodes, materialize(
            self._verify(tiles, texts, JaccardVerifier.all_links).distinct()
        )

    def _labelled_texts(self, docs: DataFrame) -> DataFrame:
        """Return digest, text_hash, copies, n_shingles and the component label, id and size for each distinct text."""
        with workspace(docs.sparkSession) as persist:
            nodes, texts, members = self._candidates(docs)
            cells = self._sized(members, "cell")
            assignments = salted_join_groups(
                members, cells, "cell", "size", spread_by="node"
            ).withColumn("block", _block_id())
            centres = cells.select(
                "cell",
                _explode_block_ids("blocks").alias("block"),
                col("cell").alias("node"),
            )
            blocks = (
                assignments.filter("node != cell")
                .select(centres.columns)
                .union(centres)
            )
            tiles = blocks.selectExpr("xxhash64(cell, block) AS tile", "node")
            labels = connected_components(
                materialize(self._verify(tiles, texts, JaccardVerifier.spanning_links))
            )
            if not cells.filter("blocks > 1").isEmpty():
                unresolved = self._undecided(
                    assignments.filter("blocks > 1").select(members.columns),
                    labels,
                    texts,
                )
                links = materialize(
                    self._verify(
                        self._tiles(unresolved), texts, JaccardVerifier.spanning_links
                    )
                )
                labels = connected_components(labels.union(links))
            labelled = materialize(_with_component(nodes, labels))
            component_stats = labelled.groupBy("component").agg(
                F.min("first_id").alias("component_id"),
                F.sum("copies").alias("component_size"),
            )
            return persist(
                salted_join_groups(
                    labelled,
                    materialize(component_stats),
                    "component",
                    "component_size",
                    spread_by="node",
                )
            )

    def _candidates(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all nodes, the texts of nodes assigned to a cell, and the cell members (cell, node, n_shingles)."""
        with workspace(docs.sparkSession) as persist:
            texts = distinct_texts(docs).withColumns(
                {"digest": text_digest(), "text_hash": xxhash64("text")}
            )
            node_signatures = texts.mapInArrow(
                partial(
                    _compute_signatures,
                    width=self.width,
                    scheme=PartEnum(self._fraction),
                ),
                f"{texts.drop('text').schema.toDDL()}, n_shingles bigint, spare bigint, signatures array<bigint>",
            )
            node_signatures = materialize(
                node_signatures.withColumn("node", monotonically_increasing_id())
            )
            members = persist(
                _assign_cells(_select_candidate_signatures(node_signatures))
            )
            nodes = persist(node_signatures.drop("signatures", "spare"))
            candidate_ids = members.select("node").distinct()
            candidate_nodes = materialize(
                nodes.select("node", "digest", "text_hash").join(candidate_ids, "node")
            )
            candidate_texts = (
                BloomFilter(candidate_nodes, "text_hash")
                .passing(texts, "text_hash")
                .join(candidate_nodes, "digest")
            )
            return nodes, persist(candidate_texts.select("node", "text")), members

    def _sized(self, members: DataFrame, key: str) -> DataFrame:
        """Return the member count (size) and the number of blocks needed for each key."""
        block_fraction = least(
            greatest(col("n_shingles") / self.block_shingles, lit(1 / _SETS_PER_BLOCK)),
            lit(1),
        )
        n_blocks = ceil(F.sum(block_fraction)).alias("blocks")
        return materialize(members.groupBy(key).agg(count("*").alias("size"), n_blocks))

    def _verify(
        self, tiles: DataFrame, texts: DataFrame, search: _SearchFn
    ) -> DataFrame:
        """Run ``search`` on the nodes of each tile and return the links (node, other) it finds."""
        tiles_with_text = salted_join_lookup(
            materialize(tiles), texts, "node", spread_by="tile"
        )
        return (
            tiles_with_text.repartition("tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(
                partial(
                    _search_tiles,
                    width=self.width,
                    threshold=self._fraction,
                    search=search,
                ),
                "node bigint, other bigint",
            )
        )

    def _undecided(
        self, members: DataFrame, labels: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the members of multi-block cells that may match a node in another component.

        is_core flags members in the same component as the cell's centre.
        """
        members = materialize(_with_component(members, labels))
        cells = members.groupBy("cell").agg(
            count("*").alias("size"),
            F.min(expr("if(node = cell, component, NULL)")).alias("core"),
            _has_multiple_components(),
        )
        members = materialize(
            salted_join_groups(
                members, materialize(cells.filter("is_mixed")), "cell", "size", "node"
            )
        )
        components = members.select("node", "component").distinct()
        candidate_texts = (
            BloomFilter(members, "node").passing(texts, "node").join(components, "node")
        )
        shingles = materialize(
            candidate_texts.mapInArrow(
                partial(_explode_shingles, width=self.width),
                "node bigint, component bigint, hash bigint",
            )
        )
        shared = materialize(
            shingles.groupBy("hash")
            .agg(count("*").alias("size"), _has_multiple_components())
            .filter("is_mixed")
        )
        overlaps = (
            salted_join_groups(shingles, shared, "hash", "size", spread_by="node")
            .groupBy("node")
            .count()
        )
        # The first bound prunes texts that only share a long passage; the second prunes copies with too many edits.
        candidates = materialize(
            members.join(overlaps, "node").filter(self._may_link(lit(0))).drop("size")
        )
        cell_stats = candidates.groupBy("cell").agg(
            count("*").alias("size"), F.min("n_shingles").alias("smallest")
        )
        candidates = salted_join_groups(
            candidates, materialize(cell_stats), "cell", "size", "node"
        ).filter(self._may_link("smallest"))
        return materialize(
            candidates.selectExpr(
                "cell", "node", "n_shingles", "component = core AS is_core"
            )
        )

    def _may_link(self, min_other_size: Column | str) -> Column:
        """Check if a node could reach the threshold given the ``count`` shingles it shares with other components."""
        union_size = (
            col("n_shingles") + greatest(min_other_size, "count") - col("count")
        )
        return (
            col("count") * self._fraction.denominator
            >= union_size * self._fraction.numerator
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Return (tile, node) rows such that any two members of a cell share a tile, unless both are core members."""
        members = members.withColumn("side", struct("cell", "is_core"))
        sides_by_cell = self._sized(members, "side").groupBy("side.cell")
        cells = sides_by_cell.agg(
            F.sum("size").alias("size"),
            F.sum(expr("if(side.is_core, 0, blocks)")).alias("outer_blocks"),
            F.sum("blocks").alias("all_blocks"),
        )
        # Core blocks are numbered after the outer (non-core) blocks and are paired only with outer blocks.
        block_ranges = salted_join_groups(
            members,
            materialize(cells.filter("outer_blocks > 0")),
            "cell",
            "size",
            "node",
        ).selectExpr(
            "cell",
            "node",
            "if(is_core, all_blocks - outer_blocks, outer_blocks) AS blocks",
            "if(is_core, outer_blocks, 0) AS first_block",
            "if(is_core, outer_blocks, all_blocks) AS partners",
        )
        block_pairs = block_ranges.withColumn(
            "own", col("first_block") + _block_id()
        ).withColumn("far", _explode_block_ids("partners"))
        return block_pairs.selectExpr(
            "xxhash64(cell, least(own, far), greatest(own, far)) AS tile", "node"
        )


def _join_text_attributes(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each row's doc_id joined by digest to a materialized table of distinct texts."""
    doc_digests = docs.select(doc_id(), text_digest().alias("digest"))
    return salted_join_groups(
        doc_digests, texts, "digest", "copies", spread_by="doc_id"
    )


def _select_candidate_signatures(node_signatures: DataFrame) -> DataFrame:
    """Return each node's shared signatures, minus the ``spare`` most frequent, and a frequency-based centrality."""
    exploded = node_signatures.select(
        "node", "n_shingles", "spare", explode("signatures").alias("signature")
    )
    shared = materialize(exploded.groupBy("signature").count().filter("count > 1"))
    with_counts = salted_join_groups(
        BloomFilter(shared, "signature").passing(exploded, "signature"),
        shared,
        "signature",
        "count",
        "node",
    )
    per_node = with_counts.groupBy("node", "n_shingles", "spare").agg(
        sort_array(collect_list(struct("count", "signature"))).alias("by_rarity"),
        F.sum(ceil(log2("count"))).alias("popularity"),
    )
    return materialize(
        per_node.filter("size(by_rarity) > spare").selectExpr(
            "node",
            "n_shingles",
            "shiftleft(popularity, 24) + pmod(xxhash64(node), 16777216) AS centrality",
            "slice(by_rarity.signature, 1, int(size(by_rarity) - spare)) AS signatures",
        )
    )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    exploded = nodes.select(
        "node", "n_shingles", "centrality", explode("signatures").alias("signature")
    )
    centres = exploded.groupBy("signature").agg(
        count("*").alias("size"), max_by("node", "centrality").alias("cell")
    )
    members = salted_join_groups(
        exploded,
        materialize(centres.filter("size > 1")),
        "signature",
        "size",
        spread_by="node",
    )
    return members.select("cell", "node", "n_shingles").distinct()


def _block_id() -> Column:
    return pmod(xxhash64("node"), col("blocks"))


def _explode_block_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_mixed")


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        shingle_sets = build_shingles(batch["text"], width)
        sizes = np.diff(shingle_sets.offsets)
        new_columns = {
            "n_shingles": sizes,
            "spare": scheme.spare(sizes),
            "signatures": arrays.to_list_array(*scheme.sign(shingle_sets)),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names if name != "text"}
            | new_columns
        )


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        shingle_sets = build_shingles(batch["text"], width)
        rows = batch.select(["node", "component"]).take(
            arrays.offsets_to_row_indices(shingle_sets.offsets)
        )
        yield rows.append_column("hash", pa.array(shingle_sets.hashes.view(np.int64)))


def _search_tiles(
    batches: Iterable[pa.RecordBatch],
    width: int,
    threshold: Fraction,
    search: _SearchFn,
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches_by_key(batches, "tile", "text"):
        verifier = JaccardVerifier(build_shingles(batch["text"], width), threshold)
        offsets = arrays.find_run_offsets(batch["tile"].to_numpy())
        links = [
            link
            for start, stop in zip(offsets, offsets[1:])
            for link in search(verifier, np.arange(start, stop))
        ]
        node, other = batch["node"].to_numpy()[
            np.array(links, np.int64).reshape(-1, 2).T
        ]
        yield pa.record_batch({"node": node, "other": other})
