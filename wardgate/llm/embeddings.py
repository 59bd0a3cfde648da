"""Near-duplicate embedding detection: find candidates with binary codes, then verify them on the full vectors.

1. Deduplicate identical vectors into one node and compute its codes and correction factors (see `binary_codes`).
2. Bucket nodes by bands of code bits (locality-sensitive hashing). Band width and count scale with the data to
   keep buckets small and the false negative rate fixed. Buckets that are still too large are split into tiles.
3. Prune nearly all pairs in each tile using similarity estimates and their confidence bounds. Only codes are
   shuffled to the tiles at this stage.
4. Join the remaining candidates to their vectors and verify them with double-precision cosine similarity.

Pairs are never materialized as rows: each tile emits a link count and a single edge per node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardgate.errors import ConfigurationError
from wardgate.execution import materialize, summarize
from wardgate.llm.arrays import list_array
from wardgate.llm.binary_codes import BinaryQuantizer, bands_needed
from wardgate.llm.frames import workspace
from wardgate.operators.components import (
    find_component_roots,
    find_local_component_roots,
)
from wardgate.operators.rows import aggregate, join_lookup

_TILE_COLUMNS = ("bucket", "low_block", "high_block")
_CODE_COLUMNS = ("node", "dimensions", "code", "factors")
_NODE_SCHEMA = (
    "node bigint, space bigint, dimensions int, copies bigint, vector array<double>, "
    "code binary, factors array<float>, band_keys array<bigint>"
)


@dataclass(frozen=True)
class CosineSearch:
    """Settings for linking vectors whose cosine similarity is at least `cosine`.

    A link is missed with probability at most `miss_risk`. There are no false positives.
    """

    cosine: float = 0.98
    miss_risk: float = 1e-6
    bucket_nodes: int = 256
    block_nodes: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.cosine <= 1
            and 0 < self.miss_risk < 1
            and min(self.bucket_nodes, self.block_nodes) > 0
        ):
            raise ConfigurationError(f"Unsupported {self}")


def near_duplicate_vectors(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    The input needs `vec_id`, `embedding` and `label`. Rows are compared only if they have the same non-null label
    and the same dimension. Null, empty and zero vectors never match, nor do those with a null or non-finite element.

    `n_links` counts the other directly linked rows, including duplicates. `component_id` is the smallest id in the
    row's connected component, and `kept` is true if that is the row's own id. Rows with null ids are included, but
    `component_id` is null only if the component has no other id.
    """
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), FALSE))"
    is_valid = f"label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    )
    rows = rows.selectExpr(
        "*", f"IF({is_valid}, xxhash64(label, vector), NULL) AS node"
    )
    with workspace(vectors.sparkSession):
        distinct_vectors = aggregate(
            rows.where("node IS NOT NULL"),
            [
                "node",
                "xxhash64(label, size(vector)) AS space",
                "size(vector) AS dimensions",
            ],
            copies="count(*)",
            vector="any_value(vector)",
        )
        comparer = _Comparer.sized_for(search, _max_space_size(distinct_vectors))
        nodes = materialize(
            distinct_vectors.mapInArrow(comparer.encode, _NODE_SCHEMA), "nodes"
        )
        tile_results = materialize(_compare_tiles(nodes, comparer), "links")
        return materialize(
            _build_row_results(rows.select("vec_id", "node"), nodes, tile_results),
            "vectors",
            lasting=True,
        )


def _max_space_size(nodes: DataFrame) -> int:
    return summarize(
        aggregate(nodes, ["space"], nodes="count(*)"), most="coalesce(max(nodes), 1)"
    )["most"]


def _compare_tiles(nodes: DataFrame, comparer: "_Comparer") -> DataFrame:
    """Return one row per tile and linked `node`, with its tile-local linked row count (`links`) and component `root`."""
    banded = nodes.selectExpr(
        *_CODE_COLUMNS, "space", "posexplode(band_keys) AS (band, band_key)"
    )
    bucketed = banded.selectExpr(
        *_CODE_COLUMNS, "band", "xxhash64(space, band, band_key) AS bucket"
    )
    block_counts = aggregate(
        bucketed,
        ["bucket"],
        blocks=f"int(ceil(count(*) / {comparer.search.block_nodes}))",
    )
    with_block_counts = join_lookup(
        bucketed, block_counts.where("blocks > 1"), ["bucket"], "left"
    ).fillna({"blocks": 1})
    replicated = with_block_counts.selectExpr(
        "*",
        "int(pmod(node, blocks)) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiled = replicated.selectExpr(
        "bucket",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "band",
        "block",
        *_CODE_COLUMNS,
    )
    candidate_schema = tiled.select(*_TILE_COLUMNS, "band", "block", "node").schema
    candidates = tiled.groupBy(*_TILE_COLUMNS).applyInArrow(
        lambda tile: comparer.screen(tile), candidate_schema
    )
    with_vectors = candidates.join(
        nodes.select(*_CODE_COLUMNS, "copies", "vector"), "node"
    )
    return with_vectors.groupBy(*_TILE_COLUMNS).applyInArrow(
        lambda tile: comparer.link(tile), "node long, links long, root long"
    )


def _build_row_results(
    rows: DataFrame, nodes: DataFrame, tile_results: DataFrame
) -> DataFrame:
    roots = find_component_roots(tile_results.select("node", "root"))
    link_counts = aggregate(tile_results, ["node"], links="sum(links)")
    node_rows = materialize(rows, "rows")
    invalid_rows = node_rows.where("node IS NULL")
    node_rows = node_rows.where("node IS NOT NULL")
    with_links = (
        nodes.select("node", "copies")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
    )
    node_results = with_links.selectExpr(
        "node",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS root",
    )
    with_roots = join_lookup(node_rows, node_results, ["node"])
    with_component_ids = join_lookup(
        with_roots,
        aggregate(with_roots, ["root"], component_id="min(vec_id)"),
        ["root"],
    )
    all_rows = with_component_ids.select("vec_id", "n_links", "component_id").union(
        invalid_rows.selectExpr("vec_id", "0L", "vec_id")
    )
    return all_rows.selectExpr("*", "vec_id <=> component_id AS kept")


@dataclass
class _Comparer:
    """Executor-side logic for encoding batches of nodes and comparing the nodes in a tile."""

    search: CosineSearch
    band_bits: int
    bands: int
    _codecs: dict[int, BinaryQuantizer] = field(default_factory=dict)

    @classmethod
    def sized_for(cls, search: CosineSearch, num_nodes: int) -> "_Comparer":
        band_bits = max(1, math.ceil(math.log2(num_nodes / search.bucket_nodes)))
        return cls(
            search,
            band_bits,
            bands_needed(search.cosine, band_bits, search.miss_risk / 2),
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in batch["dimensions"].unique().to_pylist():
                nodes = batch.filter(pc.equal(batch["dimensions"], dimensions))
                codes, factors = self._codec(dimensions).encode(
                    _normalize_vectors(nodes["vector"])
                )
                keys = self._band_keys(np.unpackbits(codes, axis=1))
                nodes = nodes.append_column(
                    "code", pa.array(map(bytes, codes), pa.binary())
                )
                yield nodes.append_column(
                    "factors", _to_list_array(factors)
                ).append_column("band_keys", _to_list_array(keys))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the tile assignments of the candidate nodes that need full-vector verification."""
        left, right, candidate_mask = self._undecided_pairs(tile)
        candidate_indices = np.union1d(
            left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
        )
        return tile.select([*_TILE_COLUMNS, "band", "block", "node"]).take(
            candidate_indices
        )

    def link(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, candidate_mask = self._undecided_pairs(tile)
        vectors = _normalize_vectors(tile["vector"])
        link_mask = candidate_mask & (
            vectors[left] @ vectors[right].T >= self.search.cosine
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += link_mask @ copies[right]
        link_counts[right] += copies[left] @ link_mask
        rows, columns = np.nonzero(link_mask)
        roots = find_local_component_roots(
            len(tile), np.column_stack([left[rows], right[columns]])
        )
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    def _undecided_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of the tile's two blocks and a mask of the candidate pairs assigned to this tile.

        Each pair is assigned to its first matching band, so it is counted only once.
        """
        low_block, high_block, band, dimensions = (
            tile[name][0].as_py() for name in (*_TILE_COLUMNS[1:], "band", "dimensions")
        )
        codec = self._codec(dimensions)
        blocks = tile["block"].to_numpy()
        nodes = tile["node"].to_numpy()
        left = np.flatnonzero(blocks == low_block)
        right = np.flatnonzero(blocks == high_block)
        bits = np.unpackbits(
            np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8)
        ).reshape(len(tile), -1)
        factors = _to_matrix(tile["factors"])
        estimates = (
            codec.decode(bits[left], factors[left], 0)
            @ codec.decode(bits[right], factors[right], 1).T
        )
        error_bounds = codec.shortfall(
            factors[left], factors[right], self.search.cosine, self.search.miss_risk / 2
        )
        candidate_mask = estimates + error_bounds >= self.search.cosine
        if low_block == high_block:
            candidate_mask &= nodes[left, None] < nodes[right]
        for earlier_keys in self._band_keys(bits).T[:band]:
            candidate_mask &= earlier_keys[left, None] != earlier_keys[right]
        return left, right, candidate_mask

    def _band_keys(self, bits: np.ndarray) -> np.ndarray:
        bit_indices = np.random.default_rng(self.search.seed).integers(
            bits.shape[1], size=(self.bands, self.band_bits)
        )
        return bits[:, bit_indices] @ (1 << np.arange(self.band_bits))

    def _codec(self, dimensions: int) -> BinaryQuantizer:
        if dimensions not in self._codecs:
            self._codecs[dimensions] = BinaryQuantizer(dimensions, self.search.seed)
        return self._codecs[dimensions]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _normalize_vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors, scaling by the largest absolute value first to avoid overflow and underflow."""
    vectors = _to_matrix(lists)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
