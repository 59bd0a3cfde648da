"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, VLDB 2012).

With shingles sorted by ascending frequency, two sets can be similar only if their short prefixes share a shingle.

1. Deduplicate identical shingle sets. Prune sets with so many unique shingles that their prefix cannot overlap any
   other; this removes most of a corpus.
2. Group sets by size and prefix. Filter pairs of groups that share a prefix shingle by their sizes, the shingle's
   positions and small bitmaps of their members.
3. Expand the group pairs into member pairs and verify them on the full sets.

A cluster of n near-duplicates has about n squared similar pairs, but n are enough to connect it. Clustering
therefore first compares each group with just one representative group per shingle, then runs the full join only
across different clusters.

The documents are scanned three times, so materialize a computed input first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.errors import ConfigurationError
from wardgate.execution import materialize, summarize
from wardgate.llm.frames import DOCUMENT_KEY, flatten_document, workspace, wrapped
from wardgate.llm.shingle_sets import PARITY_WORDS, shared_shingle_counts, shingle_sets
from wardgate.operators.components import find_component_roots
from wardgate.operators.rows import aggregate, join_lookup, filter_without_pushdown

# Groups that share a prefix shingle are joined in tiles of roughly this many groups per side.
TILE_GROUPS = 1024


@dataclass(frozen=True)
class JaccardConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. A text that is null or has no words has an empty set and never matches.
    """

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ConfigurationError(f"Unsupported {self}")

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for whether sets with the given sizes and overlap meet the similarity threshold."""
        return f"{100 + self.percent} * bigint({overlap}) >= {self.percent} * ({size} + {other_size})"


def near_duplicate_clusters(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's `doc_id`, shingle set size (`n_shingles`) and smallest id in its cluster (`component_id`).

    Rows with null or duplicate ids are clustered like any other. A cluster with only null ids has a null id.
    """
    return _assign_clusters(docs, similarity).selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster, choosing the smallest id.

    Rows without words are dropped only if they duplicate another row's id and text.
    """
    retained_keys = (
        _assign_clusters(docs, similarity)
        .where("document_key = keeper")
        .select("document_key")
    )
    distinct_docs = wrapped(docs, f"{DOCUMENT_KEY} AS document_key").dropDuplicates(
        ["document_key"]
    )
    return flatten_document(
        distinct_docs.join(retained_keys, "document_key", "left_semi")
    )


def similar_pairs(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each row's set membership.

    A pair has `doc_id` and `other_doc_id`, the smallest id for each set, and their `jaccard` similarity.
    Membership maps each `doc_id` to its set's `representative_id`. The number of pairs is quadratic in cluster
    size, so prefer `near_duplicate_clusters` if only the clusters are needed.
    """
    with workspace(docs.sparkSession):
        catalog = materialize(
            _build_set_catalog(docs, similarity), "catalog", lasting=True
        )
        sets = _candidate_sets(docs, catalog, similarity)
        members = _assign_prefix_groups(sets, similarity).selectExpr(
            "*", "set_key AS class"
        )
        candidates = _pairs_across_clusters(members, sets, similarity)
        matches = materialize(
            _verified(candidates, sets, similarity), "links", lasting=True
        )
    ids = materialize(
        aggregate(catalog, ["set_key"], representative_id="min(doc_id)"),
        "representatives",
    )
    with_ids = matches.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b")
    return (
        with_ids.selectExpr(
            "least(id_a, id_b) AS doc_id",
            "greatest(id_a, id_b) AS other_doc_id",
            "jaccard",
        ),
        catalog.join(ids, "set_key").select("doc_id", "representative_id"),
    )


def _assign_clusters(docs: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return the catalog with each row's `component_id` and the document key to retain for its cluster (`keeper`)."""
    with workspace(docs.sparkSession):
        catalog = materialize(_build_set_catalog(docs, similarity), "catalog")
        sets = _candidate_sets(docs, catalog, similarity)
        members = _assign_prefix_groups(sets, similarity)
        roots = find_component_roots(
            _verified(
                _pairs_with_representatives(members, similarity), sets, similarity
            ).drop("jaccard")
        )
        cross_cluster_matches = _verified(
            _pairs_across_clusters(_with_cluster(members, roots), sets, similarity),
            sets,
            similarity,
        )
        clustered = _with_cluster(
            catalog,
            find_component_roots(roots.union(cross_cluster_matches.drop("jaccard"))),
        )
        retained_key_expr = (
            "min(struct(doc_id IS NULL, doc_id, document_key)).document_key"
        )
        clusters = aggregate(
            clustered, ["class"], component_id="min(doc_id)", keeper=retained_key_expr
        )
        return materialize(
            join_lookup(clustered, clusters, ["class"]), "classes", lasting=True
        )


def _build_set_catalog(docs: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return each row's `doc_id`, `document_key`, `set_key` and `size`. Empty sets get a separate key per document."""
    texts = docs.selectExpr("doc_id", f"{DOCUMENT_KEY} AS document_key", "text")
    sets = shingle_sets(texts, similarity.shingle_words, with_shingles=False)
    return sets.withColumn("set_key", F.expr("IF(size = 0, document_key, set_key)"))


def _candidate_sets(
    docs: DataFrame, catalog: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the distinct sets, with their shingles, that overlap the rest of the corpus enough to possibly match."""
    total_shingles = summarize(catalog, shingles="coalesce(sum(size), 0)")["shingles"]
    shared_counts = shared_shingle_counts(
        docs, similarity.shingle_words, total_shingles
    )
    distinct_sets = aggregate(
        catalog, ["set_key"], size="max(size)", document_key="min(document_key)"
    )
    candidates = distinct_sets.join(shared_counts, "set_key").where(
        f"100 * shared >= {similarity.percent} * size"
    )
    # These keys grow with the corpus, so never broadcast them. A shuffle hash join also avoids sorting the texts.
    candidate_keys = materialize(candidates.select("document_key"), "linkable").hint(
        "shuffle_hash"
    )
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS document_key", "text").join(
        candidate_keys, "document_key", "left_semi"
    )
    return materialize(
        shingle_sets(texts.select("text"), similarity.shingle_words).dropDuplicates(
            ["set_key"]
        ),
        "sets",
    )


def _assign_prefix_groups(sets: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Compute each set's `group_key` and `prefix`. Shingles unique to a set sort first but never match, so omit them."""
    postings = sets.selectExpr("set_key", "size", "explode(shingles) AS shingle")
    frequencies = aggregate(postings, ["shingle"], frequency="count(*)").where(
        "frequency > 1"
    )
    ranked = aggregate(
        join_lookup(postings, frequencies, ["shingle"]).repartition("set_key"),
        ["set_key", "size"],
        shared="count(*)",
        rarest_first="sort_array(collect_list(struct(frequency, shingle))).shingle",
    )
    prefix_length = f"shared + 1 - (size * {similarity.percent} + 99) DIV 100"
    prefixes = ranked.where(f"{prefix_length} > 0").selectExpr(
        "set_key",
        "size",
        "shared",
        f"slice(rarest_first, 1, int({prefix_length})) AS prefix",
    )
    return materialize(
        prefixes.selectExpr("*", "xxhash64(size, prefix) AS group_key"), "prefixes"
    )


def _postings(members: DataFrame, *keys: str) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    `remaining` is an upper bound on the overlap with any set whose first shared shingle is this one.
    """
    groups = aggregate(
        members, [*keys, "size", "shared", "prefix"], leader="min(set_key)"
    )
    exploded = groups.selectExpr(
        *keys, "leader", "size", "shared", "posexplode(prefix) AS (position, shingle)"
    )
    return exploded.selectExpr(
        *keys, "leader", "size", "shingle", "shared - position AS remaining"
    )


def _pairs_with_representatives(
    members: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Pair each set with its group's leader, and each leader with the representative group of each prefix shingle."""
    postings = _postings(members, "group_key")
    representatives = aggregate(
        postings,
        ["shingle"],
        centre="max(struct(remaining / size, leader, size, remaining))",
    )
    candidates = join_lookup(postings, representatives, ["shingle"]).where(
        similarity.reached("least(remaining, centre.remaining)", "size", "centre.size")
    )
    leaders = aggregate(members, ["group_key"], leader="min(set_key)")
    member_pairs = join_lookup(members, leaders, ["group_key"]).selectExpr(
        "set_key AS a", "leader AS b"
    )
    return (
        member_pairs.union(candidates.select("leader", "centre.leader"))
        .where("a != b")
        .distinct()
    )


def _pairs_across_clusters(
    members: DataFrame, sets: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return all pairs of sets from different clusters that pass the prefix, size, position and bitmap filters.

    Groups in a shingle's largest cluster are joined only with groups outside it, so an already connected cluster
    adds no comparisons.
    """
    members = members.withColumn("group_key", F.xxhash64("group_key", "class"))
    postings = materialize(
        _postings(members, "group_key", "class").drop("leader"), "postings"
    )
    cluster_stats = aggregate(
        postings, ["shingle", "class"], groups="count(*)", least_size="min(size)"
    )
    cross_cluster_shingles = aggregate(
        cluster_stats,
        ["shingle"],
        main="max(struct(groups, class)).class",
        least_size="min(least_size)",
        tile_rows=f"ceil(sum(groups) / {TILE_GROUPS})",
        tile_columns=f"ceil((sum(groups) - max(groups)) / {TILE_GROUPS})",
    ).where("tile_columns > 0")
    candidates = join_lookup(postings, cross_cluster_shingles, ["shingle"]).where(
        similarity.reached("remaining", "size", "least_size")
    )
    candidates = materialize(
        candidates.join(_common_parities(members, sets), "group_key"), "contested"
    )
    min_hamming_distance = " + ".join(
        f"bit_count(a.odd[{word}] & b.even[{word}] | a.even[{word}] & b.odd[{word}])"
        for word in range(PARITY_WORDS)
    )
    max_overlap = f"least(a.remaining, b.remaining, (a.size + b.size - ({min_hamming_distance})) DIV 2)"
    can_match = similarity.reached(max_overlap, "a.size", "b.size")
    join_condition = f"a.shingle = b.shingle AND a.tile = b.tile AND (a.class = a.main OR a.class < b.class) AND {can_match}"
    all_groups, minority_groups = _tiled(candidates)
    joined = all_groups.alias("a").join(
        minority_groups.alias("b"), F.expr(join_condition)
    )
    group_keys = "a.group_key, b.group_key"
    group_pairs = joined.selectExpr(
        f"least({group_keys}) AS group_a", f"greatest({group_keys}) AS group_b"
    ).distinct()
    group_members = members.select("group_key", "set_key")
    expanded = group_pairs.join(group_members.toDF("group_a", "a"), "group_a")
    return expanded.join(group_members.toDF("group_b", "b"), "group_b").select("a", "b")


def _tiled(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replicate each posting across a row of its shingle's tiles, and those outside the largest cluster down a column.

    Any row and column share exactly one `tile`, which spreads the join for a skewed shingle over many tasks.
    """
    row_tiles = "transform(sequence(0, tile_columns - 1), i -> pmod(group_key, tile_rows) * tile_columns + i)"
    column_tiles = "transform(sequence(0, tile_rows - 1), i -> i * tile_columns + pmod(group_key, tile_columns))"
    return (
        postings.selectExpr("*", f"explode({row_tiles}) AS tile"),
        postings.where("class != main").selectExpr(
            "*", f"explode({column_tiles}) AS tile"
        ),
    )


def _common_parities(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For each group, return the parity bits that are set (`odd`) or unset (`even`) in every member's bitmap."""
    words = [f"parities[{word}]" for word in range(PARITY_WORDS)]
    return aggregate(
        members.select("set_key", "group_key").join(
            sets.select("set_key", "parities"), "set_key"
        ),
        ["group_key"],
        odd=f"array({', '.join(f'bit_and({word})' for word in words)})",
        even=f"array({', '.join(f'bit_and(~{word})' for word in words)})",
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the pairs (`a`, `b`) that meet the threshold, with their exact `jaccard` similarity."""
    for side in "ab":
        pairs = pairs.join(
            sets.drop("parities").toDF(side, f"size_{side}", f"shingles_{side}"), side
        )
    overlaps = pairs.selectExpr(
        "*", "size(array_intersect(shingles_a, shingles_b)) AS overlap"
    )
    matches = filter_without_pushdown(
        overlaps, similarity.reached("overlap", "size_a", "size_b")
    )
    return matches.selectExpr(
        "a", "b", "overlap / (size_a + size_b - overlap) AS jaccard"
    )


def _with_cluster(rows: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = rows.join(roots.toDF("set_key", "root"), "set_key", "left")
    return with_roots.withColumn("class", F.coalesce("root", "set_key")).drop("root")
