"""Exact Jaccard similarity self-join on document shingle sets, using count-vector R-trees.

A corpus does not fit in one tree, so Spark first partitions the sets into small cells without losing any link
(a pair that meets the similarity threshold):

1. Deduplicate identical sets to one representative.
2. Prune sets that have too many unique shingles to reach the threshold with any other set.
3. Apply the prefix filter: linked sets must share one of their rarest shingles. Each set is assigned to a home
   block (where it is ``resident``), keyed by the smallest document id it shares such a shingle with. It is also
   replicated to earlier blocks whose resident sets share one with it.
4. Split large blocks into tiles. A cell is a single tile or a pair of tiles.

Within each cell, a ``CountTree`` bounds the overlaps and the remaining candidate pairs are verified on their shingles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate, with_columns
from staymatch.llm.components import connected_components
from staymatch.llm.corpus import Corpus, stored
from staymatch.llm.groups import drop_singleton_groups, with_group_totals
from staymatch.llm.kernels.count_tree import CountTree
from staymatch.llm.kernels.text import (
    Ragged,
    mix64,
    row_blocks,
    shingle_sets,
    hash_words,
)

_PROFILE_SCHEMA = "doc_id bigint, comparable boolean, n_shingles bigint, digest_1 bigint, digest_2 bigint"
_SET_KEY = ("n_shingles", "digest_1", "digest_2")
_SET_AGGREGATES = {"representative_id": "min(doc_id)", "copies": "count(*)"}
_LINK_SCHEMA = (
    "doc_id bigint, other_id bigint, intersection_size bigint, union_size bigint"
)
_PARTNER_COUNT_SCHEMA = "representative_id bigint, partners bigint"
_EDGE_SCHEMA = "node bigint, other bigint, block bigint"

# Approximate maximum number of shingles per tile, regardless of document count.
_TILE_SHINGLES = 1 << 19
# Approximate number of documents sampled from a large block and compared with all of its tiles, to find the
# near-duplicate cluster that causes the skew.
_PROBES_PER_BLOCK = 8


class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` produces a single
    shingle of all its words. A null text or one without words has an empty set and matches nothing. Shingles are
    compared by 64-bit hash. See ``Corpus`` for invalid ids and duplicate rows.

    ``tile_rows`` is the approximate maximum number of documents per tile and affects only performance.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_rows: int = 256,
    ):
        if shingle_words < 1 or tile_rows < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words and tile_rows must be at least 1, and threshold above 0 and at most 1"
            )
        self._corpus = Corpus(docs)
        self._width = shingle_words
        self._tile_rows = tile_rows
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative_id`` (smallest id with the same set) per document."""
        return self._per_document("representative_id", lambda sets: sets)

    def links(self) -> DataFrame:
        """Return each linked pair of representatives once, with its exact intersection and union sizes.

        Pairs are ordered so that ``doc_id`` < ``other_id``. The output is quadratic in the size of a near-duplicate
        cluster; ``link_counts`` and ``components`` avoid materializing these rows.
        """
        return self._search(self._every_cell(), _find_links, _LINK_SCHEMA)

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``n_links`` (including links to duplicates) per document.

        Links are counted within each cell, so Spark never materializes the pairs. Unlike ``components``, this
        verifies every link.
        """
        set_counts = stored(
            aggregate(self._profiles.where("comparable"), _SET_KEY, _SET_AGGREGATES)
        )
        cells = self._every_cell().join(
            set_counts.selectExpr("representative_id AS doc_id", "copies"), "doc_id"
        )
        cell_counts = self._search(cells, _count_partners, _PARTNER_COUNT_SCHEMA)
        partner_counts = stored(
            aggregate(cell_counts, ["representative_id"], {"partners": "sum(partners)"})
        )

        def with_link_count(sets: DataFrame) -> DataFrame:
            joined = sets.join(partner_counts, "representative_id", "left")
            return joined.selectExpr(
                "*", "copies - 1 + coalesce(partners, 0) AS n_links"
            )

        return self._per_document("n_links", with_link_count, otherwise="0L")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its component) per document."""
        probe_edges = stored(
            self._search(
                _build_probe_cells(self._blocks), _find_spanning_edges, _EDGE_SCHEMA
            )
        )
        cells = _all_cells(_mark_largest_component(self._blocks, probe_edges))
        edges = stored(
            self._search(cells, _find_spanning_edges, _EDGE_SCHEMA)
        ).unionByName(probe_edges)
        component_ids = connected_components(edges).withColumnRenamed(
            "node", "representative_id"
        )

        def with_component_id(sets: DataFrame) -> DataFrame:
            joined = sets.join(component_ids, "representative_id", "left")
            return joined.selectExpr(
                "*", "coalesce(component, representative_id) AS component_id"
            )

        return self._per_document("component_id", with_component_id)

    def deduplicated(self) -> DataFrame:
        """Return the full row of the document with the smallest id in each connected component."""
        return self._corpus.without(self.components().where("doc_id != component_id"))

    @cached_property
    def _profiles(self) -> DataFrame:
        """The size and 128-bit digest of each document's shingle set."""
        comparable = self._corpus.comparable.selectExpr("*", "true AS comparable")
        texts = comparable.unionByName(
            self._corpus.strays.selectExpr("*", "false AS comparable")
        )
        profiles = stored(
            texts.mapInArrow(
                partial(_compute_profiles, width=self._width), _PROFILE_SCHEMA
            )
        )
        return with_columns(profiles, {"comparable": "comparable AND n_shingles > 0"})

    def _per_document(
        self, name: str, transform, otherwise: str = "doc_id"
    ) -> DataFrame:
        """Join the per-set column ``name``, as returned by ``transform``, back to each document.

        Documents that are not comparable get the SQL expression ``otherwise`` instead.
        """
        joined = with_group_totals(
            self._profiles.where("comparable"),
            _SET_KEY,
            _SET_AGGREGATES,
            "doc_id",
            transform,
        )
        excluded = self._profiles.where("NOT comparable").selectExpr(
            "doc_id", "n_shingles", f"{otherwise} AS {name}"
        )
        return joined.select(*excluded.columns).unionByName(excluded)

    @cached_property
    def _sets(self) -> DataFrame:
        """The shingle sets of the representatives that remain candidates after pruning.

        Shingles are sampled by hash range, at a rate somewhat above the fraction of a set that a match may lack.
        This finds enough unique shingles to prune most documents. The rest are kept, so the sampling rate does not
        affect the result.
        """
        sample_rate = min(1.0, float(1 - self._threshold) * 3 / 2 + 0.02)
        sample_fn = partial(_sample_shingles, width=self._width, share=sample_rate)
        sampled = self._corpus.comparable.mapInArrow(
            sample_fn, "doc_id bigint, shingle bigint"
        )
        doc_id_bounds = aggregate(
            sampled, ["shingle"], {"doc_id": "min(doc_id)", "last": "max(doc_id)"}
        )
        unique_counts = aggregate(
            doc_id_bounds.where("doc_id = last"), ["doc_id"], {"n_unique": "count(*)"}
        )

        representatives = aggregate(
            self._profiles.where("comparable"), _SET_KEY, {"doc_id": "min(doc_id)"}
        )
        can_match = f"n_shingles - coalesce(n_unique, 0) >= {_ceil_shingle_fraction(self._threshold)}"
        candidates = stored(
            representatives.join(unique_counts, "doc_id", "left")
            .where(can_match)
            .select("doc_id")
        )
        texts = self._corpus.comparable.join(candidates, "doc_id", "left_semi")
        return stored(
            texts.mapInArrow(
                partial(_compute_shingles, width=self._width),
                "doc_id bigint, shingles array<bigint>",
            )
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """Block assignments as ``(block, doc_id, resident, weight)``.

        Two linked sets share exactly one block in which at least one of them is resident. ``weight`` is the tile
        capacity a document uses, in shingles.
        """
        sets_with_size = self._sets.selectExpr("*", "size(shingles) AS n_shingles")
        postings = sets_with_size.selectExpr(
            "doc_id", "n_shingles", "explode(shingles) AS shingle"
        )
        frequency_rank = "row_number() OVER (PARTITION BY doc_id ORDER BY group_size DESC, shingle DESC) AS place"
        ranked = drop_singleton_groups(postings, ["shingle"], "doc_id").selectExpr(
            "*", frequency_rank
        )
        min_weight = -(-_TILE_SHINGLES // self._tile_rows)
        weight = (
            f"least(greatest(n_shingles, {min_weight}), {_TILE_SHINGLES}) AS weight"
        )
        # Matching a larger set requires a higher overlap, so the smaller set of a pair can use a shorter prefix.
        in_short_prefix = f"place >= {_ceil_shingle_fraction(2 * self._threshold / (1 + self._threshold))} AS offered"
        prefix_rows = ranked.where(
            f"place >= {_ceil_shingle_fraction(self._threshold)}"
        )
        prefixes = stored(
            prefix_rows.selectExpr("doc_id", "shingle", weight, in_short_prefix)
        )

        grouped = drop_singleton_groups(
            prefixes,
            ["shingle"],
            "doc_id",
            least_id="min(doc_id)",
            is_offered="any(offered)",
        )
        shared = stored(
            grouped.where("is_offered").select(
                "doc_id", "shingle", "weight", "least_id"
            )
        )
        assigned = stored(
            shared.selectExpr(
                "* EXCEPT (least_id)",
                "min(least_id) OVER (PARTITION BY doc_id) AS home",
            )
        )
        shingle_blocks = stored(
            assigned.selectExpr("shingle", "home AS block").distinct()
        )
        replicated = assigned.join(shingle_blocks, "shingle").where("block <= home")
        return stored(
            replicated.selectExpr(
                "block", "doc_id", "block = home AS resident", "weight"
            ).distinct()
        )

    def _every_cell(self) -> DataFrame:
        """Build cells that cover every pair of documents within each block."""
        return _all_cells(self._blocks.selectExpr("*", "false AS settled"))

    def _search(self, cells: DataFrame, kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on the shingle sets of each cell."""
        threshold = self._threshold

        def apply_kernel(cell: pa.Table) -> pa.Table:
            return kernel(cell, threshold)

        return (
            cells.join(self._sets, "doc_id")
            .groupBy("block", "first_tile", "last_tile")
            .applyInArrow(apply_kernel, schema)
        )


def _ceil_shingle_fraction(share: Fraction) -> str:
    """Return a SQL expression for ``ceil(share * n_shingles)`` in exact integer arithmetic."""
    return f"(({share.numerator}L * n_shingles + {share.denominator - 1}) div {share.denominator})"


def _tile_count(members: str) -> str:
    """Return a SQL aggregate for the number of tiles needed by rows matching the predicate ``members``."""
    return f"ceil(sum(if({members}, weight, 0)) / {_TILE_SHINGLES})"


def _build_probe_cells(blocks: DataFrame) -> DataFrame:
    """Build one cell per tile for multi-tile blocks, replicating a few sampled probe documents to every tile."""
    agg_exprs = {"tiles": _tile_count("true"), "members": "count(*)"}
    large_blocks = with_group_totals(
        blocks, ["block"], agg_exprs, "doc_id", lambda sizes: sizes.where("tiles > 1")
    )
    flagged = large_blocks.selectExpr(
        "*", f"pmod(hash(doc_id), members) < {_PROBES_PER_BLOCK} AS hub"
    )
    tiles_expr = "if(hub, sequence(0, tiles - 1), array(pmod(xxhash64(doc_id), tiles)))"
    assigned = flagged.selectExpr(
        "block", "doc_id", "hub", f"explode({tiles_expr}) AS tile"
    )
    return assigned.selectExpr(
        "*", "true AS resident", "tile AS first_tile", "tile AS last_tile"
    )


def _mark_largest_component(blocks: DataFrame, probe_edges: DataFrame) -> DataFrame:
    """Flag members of each block's largest known component as ``settled``, so pairs within it can be skipped."""
    sizes = probe_edges.groupBy("block", "other").count()
    largest = stored(
        aggregate(sizes, ["block"], {"other": "max(struct(count, other)).other"})
    )
    members = probe_edges.join(largest, ["block", "other"]).selectExpr(
        "block", "node AS doc_id", "true AS settled"
    )
    return stored(
        blocks.join(members, ["block", "doc_id"], "left").fillna(False, ["settled"])
    )


def _all_cells(blocks: DataFrame) -> DataFrame:
    """Build cells that cover each pair within a block once, skipping pairs where both are ``settled``.

    Documents flagged as ``settled`` are assigned to the last tiles.
    """
    agg_exprs = {
        "open_tiles": _tile_count("NOT settled"),
        "settled_tiles": _tile_count("settled"),
    }
    tiled = with_group_totals(
        blocks,
        ["block"],
        agg_exprs,
        "doc_id",
        lambda sizes: sizes.where("open_tiles > 0"),
    )
    return tiled.selectExpr(
        "*",
        "if(settled, open_tiles, 0) + pmod(xxhash64(doc_id), if(settled, settled_tiles, open_tiles)) AS tile",
        "explode(sequence(0, open_tiles + if(settled, 0, settled_tiles) - 1)) AS partner",
    ).selectExpr(
        "block",
        "doc_id",
        "resident",
        "settled AS hub",
        "tile",
        "least(tile, partner) AS first_tile",
        "greatest(tile, partner) AS last_tile",
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    return (
        (batch, shingle_sets(hash_words(texts).hashes, width))
        for batch, texts in row_blocks(batches)
    )


def _compute_profiles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, sets in _iter_shingle_sets(batches, width):
        hashes = mix64(sets.values.view(np.uint64))
        digests = [
            Ragged(mixed.view(np.int64), sets.offsets).sums()
            for mixed in (hashes, mix64(hashes))
        ]
        columns = [batch["doc_id"], batch["comparable"], sets.sizes, *digests]
        yield pa.record_batch(columns, ["doc_id", "comparable", *_SET_KEY])


def _sample_shingles(
    batches: Iterator[pa.RecordBatch], width: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch, sets in _iter_shingle_sets(batches, width):
        sample = sets.where(sets.values.view(np.uint64) >> 32 < int(share * 2**32))
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), sample.sizes),
                "shingle": sample.values,
            }
        )


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, sets in _iter_shingle_sets(batches, width):
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets.to_lists()})


def _join_cell(cell: pa.Table, threshold: Fraction, spanning: bool):
    """Index the cell's first tile and probe with its last. Return the sorted rows, links and component labels."""
    cell = cell.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    tiles = cell["tile"].to_numpy()
    build_idx, probe_idx = (
        np.flatnonzero(tiles == cell[name][0].as_py())
        for name in ("first_tile", "last_tile")
    )
    if not len(build_idx):
        return cell, [], np.arange(len(cell))
    tree = CountTree(
        Ragged.of_lists(cell["shingles"].combine_chunks()), build_idx, threshold
    )
    return cell, *tree.links(probe_idx, spanning)


def _find_links(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a cell's links, excluding pairs of non-resident sets, which are handled in another block."""
    cell, links, _ = _join_cell(cell, threshold, spanning=False)
    links = np.array(links, np.int64).reshape(-1, 3)
    is_resident = cell["resident"].to_numpy()
    links = links[is_resident[links[:, :2]].any(1)]
    pairs, overlaps = links[:, :2], links[:, 2]
    ids = cell["doc_id"].to_numpy()[pairs]
    sizes = Ragged.of_lists(cell["shingles"].combine_chunks()).sizes[pairs]
    columns = [ids.min(1), ids.max(1), overlaps, sizes.sum(1) - overlaps]
    return pa.table(columns, ["doc_id", "other_id", "intersection_size", "union_size"])


def _count_partners(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """For each linked representative, sum the ``copies`` of the sets it links to within the cell."""
    links = _find_links(cell, threshold)
    endpoints = np.stack([links[name].to_numpy() for name in ("doc_id", "other_id")])
    weights = (
        cell["copies"]
        .take(pc.index_in(endpoints[::-1].ravel(), cell["doc_id"]))
        .to_numpy()
    )
    ids, inverse = np.unique_inverse(endpoints.ravel())
    return pa.table(
        {
            "representative_id": ids,
            "partners": np.bincount(inverse, weights).astype(np.int64),
        }
    )


def _find_spanning_edges(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return an edge from each linked document to the root of its component within the cell.

    The root is the component's smallest ``hub`` id, or its smallest id if it has no hub. Cells that share their
    hubs therefore give a component the same label.
    """
    cell, _, labels = _join_cell(cell, threshold, spanning=True)
    order = np.lexsort([cell["doc_id"].to_numpy(), ~cell["hub"].to_numpy()])
    ids, (_, root_idx, inverse, sizes) = cell["doc_id"].to_numpy()[
        order
    ], np.unique_all(labels[order])
    return pa.table(
        {"node": ids, "other": ids[root_idx[inverse]], "block": cell["block"]}
    ).filter(sizes[inverse] > 1)
