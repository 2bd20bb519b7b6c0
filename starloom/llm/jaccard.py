"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Pivots split the global shingle order into fragments, and therefore every set into segments. The
overlap of two sets is counted per fragment and summed per pair, so no task needs two complete sets
(Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017).
Prefix filtering limits the candidates to pairs that share a rare token early enough in both sets.

Documents with identical sets form one equivalence *class* and are joined once. When only connected
components are needed, near duplicates are not compared pairwise either: each set is first compared
with two representatives of each of its token buckets, and then only with sets that are still in a
different component. No edge that could change a component is skipped.

In a large corpus, many dissimilar documents share a boilerplate sentence. These pairs are pruned by
bitmap sketch before any segment is shuffled. The Hamming distance of two sketches is a lower bound on
the size of the sets' symmetric difference (Sandes et al., "Bitmap Filter", 2017), so no edge is lost.

Shingles are compared by hash. The probability that a collision changes the overlap of two
1,000-word documents is below one in a hundred million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shingle_order import SKETCH_WORDS, build_ordered_shingle_sets
from starloom.llm.tables import deduplicate_by_doc_id, read_table, split_by_ids
from starloom.operators.columns import drop_null_rows
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup, filter_by_ids
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
FRAGMENTS = 8
# Buckets with more components than this are salted across several tasks to limit skew.
LANE_COMPONENTS = 64

_WITHIN_REACH = "ours.reach >= theirs.size AND theirs.reach >= ours.size"


class JaccardJoin:
    """Find near-duplicate documents in a table by Jaccard similarity.

    Each document is represented by its set of `width`-word shingles. Words are split on ASCII
    whitespace and A-Z are lowercased. A text with fewer words is a single shingle. A null or blank
    text has an empty set and matches nothing. Two documents are linked if their intersection is at
    least `percent` percent of their union.

    Only `doc_id` and `text` are read. Rows with a null id are dropped, and rows that share an id
    are deduplicated, keeping the text that sorts last.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        fragments: int = FRAGMENTS,
    ):
        if not 0 < percent <= 100 or width < 1 or fragments < 1:
            raise ValueError(
                "percent must be from 1 to 100, and width and fragments at least 1"
            )
        self.documents = deduplicate_by_doc_id(docs)
        self._percent = percent
        # Pivots are quantiles of one sampled token per set. They balance the fragments without affecting results.
        sampled_token = F.expr("tokens[int(pmod(xxhash64(class_id), size(tokens)))]")
        quantiles = F.percentile_approx(
            sampled_token, [i / fragments for i in range(fragments)]
        )
        with releasing_shuffles(docs.sparkSession):
            self.members, sets = build_ordered_shingle_sets(
                self.documents, width, percent
            )
            sets = sets.selectExpr("*", "size - size(tokens) AS own")
            self._sets, metrics = materialize_with_metrics(sets, pivots=quantiles)
        self._pivots = sorted(set((metrics["pivots"] or [])[1:]))

    def links(self) -> DataFrame:
        """Return every linked pair of classes (`a` < `b`) with its `intersection` and `union` sizes.

        Use `members` to map each class to its documents.
        """
        return self._verified(
            self._pairs_across(
                self._prefixes().withColumn("component", F.col("class_id"))
            )
        )

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles`, `class_id` and `n_links` (number of linked documents)."""
        class_sizes = self.members.groupBy("class_id").count()
        edges = self.links().selectExpr("stack(2, a, b, b, a) AS (class_id, other)")
        counts = (
            lookup(edges, class_sizes, "other", "class_id")
            .drop("other")
            .union(class_sizes)
        )
        return lookup(
            self.members,
            counts.groupBy("class_id").agg(F.expr("sum(count) - 1 AS n_links")),
            "class_id",
        )

    def components(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles`, `component_id` (smallest id in its component) and `class_id`."""
        with releasing_shuffles(self.members.sparkSession):
            prefixes = self._prefixes()
            roots = connected_components(
                self._verified(self._pairs_with_leaders(prefixes)).select("a", "b")
            )
            cross_edges = materialize(
                self._verified(
                    self._pairs_across(_with_component(prefixes, roots))
                ).select("a", "b")
            )
            if not cross_edges.isEmpty():
                roots = connected_components(roots.union(cross_edges))
        assignments = _with_component(self.members, roots)
        return assignments.selectExpr(
            "doc_id", "n_shingles", "component AS component_id", "class_id"
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix tokens: those that could be the first it shares with a linked set.

        The overlap is at most the number of tokens from the first shared one onward. `reach` is the size
        of the largest set for which that overlap would still meet the similarity threshold.
        """
        percent = self._percent
        length = f"int(size(tokens) - ({percent} * size + 99) DIV 100 + 1)"
        prefix_tokens = self._sets.selectExpr(
            "class_id",
            "size",
            "size(tokens) AS shared",
            f"posexplode(slice(tokens, 1, {length})) AS (place, token)",
        )
        max_size_sql = f"{100 + percent}L * (shared - place) DIV {percent} - size"
        return prefix_tokens.selectExpr(
            "token", "class_id", "size", f"{max_size_sql} AS reach"
        )

    def _pairs_with_leaders(self, prefixes: DataFrame) -> DataFrame:
        """Pair each set with two representatives per bucket: one by highest `reach / size`, one sampled by hash."""
        entry = "struct(class_id, size, reach)"
        central = f"max_by({entry}, (reach / size, class_id))"
        sampled = f"min_by({entry}, xxhash64(class_id))"
        buckets = prefixes.groupBy("token").agg(
            F.expr(f"array({central}, {sampled}) AS two"), F.expr("count(*) AS n")
        )
        representatives = buckets.filter("n > 1").selectExpr(
            "token", "inline(array_distinct(two))"
        )
        return _get_candidate_pairs(
            prefixes.alias("ours").join(representatives.alias("theirs"), "token")
        )

    def _pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all pairs that share a bucket, pass the size and sketch filters, and differ in `component`.

        The smaller set of such a pair always has `reach >= size`. It is joined to the bucket's other
        components first and only then to their sets, so sets in the same component are never compared.
        """
        prefixes = materialize(_prune_prefix_entries(prefixes))
        component_counts = (
            prefixes.groupBy("token")
            .agg(F.count_distinct("component").alias("n"))
            .filter("n > 1")
        )
        salt_counts = component_counts.selectExpr(
            "token", f"ceil(n / {LANE_COMPONENTS}) AS lanes"
        )
        words = {
            f"word_{n}": _folded("sketch", SKETCH_WORDS, n) for n in range(SKETCH_WORDS)
        }
        sketches = self._sketched().selectExpr(
            "class_id", "own", *(f"{sql} AS {name}" for name, sql in words.items())
        )
        entries = materialize(
            lookup(
                drop_null_rows(lookup(prefixes, salt_counts, "token"), "lanes"),
                sketches,
                "class_id",
            )
        )
        salted = entries.withColumn("lane", F.expr("pmod(xxhash64(component), lanes)"))
        bounds = F.max("reach").alias("reach"), F.min("size").alias("size")
        component_bounds = salted.groupBy("token", "lane", "component").agg(*bounds)
        probes = entries.filter("reach >= size").withColumn(
            "lane", F.expr("explode(sequence(0L, lanes - 1))")
        )
        joined = probes.alias("ours").join(
            component_bounds.alias("theirs"), ["token", "lane"]
        )
        cross_component = joined.filter(
            f"ours.component != theirs.component AND {_WITHIN_REACH}"
        )
        probe_columns = (
            f"ours.{name}" for name in ("class_id", "size", "reach", "own", *words)
        )
        matched_probes = cross_component.select(
            "token", "theirs.component", *probe_columns
        )
        pairs = matched_probes.alias("ours").join(
            entries.alias("theirs"), ["token", "component"]
        )
        hamming = " + ".join(
            f"bit_count(ours.{name} ^ theirs.{name})" for name in words
        )
        return _get_candidate_pairs(
            pairs.filter(
                self._allows(
                    f"ours.own + theirs.own + {hamming}", "ours.size + theirs.size"
                )
            )
        )

    def _sketched(self) -> DataFrame:
        """Return each set's `size`, `sketch` and `own` (number of shingles unique to that set)."""
        return self._sets.select("class_id", "size", "own", "sketch")

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the bitmap filter on their full sketches."""
        for side in "ab":
            aliases = {f"{name}_{side}": name for name in ("size", "own", "sketch")}
            pairs = lookup(pairs, self._sketched(), side, "class_id", **aliases)
        n_words = "least(size(sketch_a), size(sketch_b))"
        word_a, word_b = (_folded(f"sketch_{side}", n_words, "n") for side in "ab")
        hamming = f"aggregate(sequence(0, {n_words} - 1), 0L, (bits, n) -> bits + bit_count({word_a} ^ {word_b}))"
        return pairs.filter(
            self._allows(f"own_a + own_b + {hamming}", "size_a + size_b")
        ).select("a", "b")

    def _allows(self, difference: str, total_size: str) -> str:
        """Build the SQL similarity predicate from two sets' symmetric difference size and combined size."""
        return f"{100 + self._percent} * ({difference}) <= {100 - self._percent} * ({total_size})"

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
        pairs = materialize(self._plausible(candidates))
        segments_a, segments_b = (self._segments(pairs, side) for side in "ab")
        joined = pairs.join(segments_a, "a").join(segments_b, ["b", "fragment"])
        overlaps = joined.selectExpr(
            "a",
            "b",
            "size_a + size_b AS sizes",
            "size(array_intersect(of_a, of_b)) AS n",
        )
        totals = overlaps.groupBy("a", "b", "sizes").agg(
            F.sum("n").alias("intersection")
        )
        pair_stats = totals.selectExpr(
            "a", "b", "intersection", "sizes - intersection AS `union`"
        )
        return pair_stats.filter(f"100 * intersection >= {self._percent} * `union`")

    def _segments(self, pairs: DataFrame, side: str) -> DataFrame:
        """Return the non-empty segments of the sets on one side of the pairs."""
        bounds = [0, *self._pivots, 2**63 - 1]
        filters = ", ".join(
            f"filter(tokens, t -> t >= {low}L AND t < {high}L)"
            for low, high in zip(bounds, bounds[1:])
        )
        sets = filter_by_ids(self._sets, pairs.select(F.col(side).alias("class_id")))
        segments = sets.selectExpr(
            f"class_id AS {side}",
            f"size AS size_{side}",
            f"posexplode(array({filters})) AS (fragment, of_{side})",
        )
        return segments.filter(f"size(of_{side}) > 0")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row per connected component: the document with the smallest id, with all its columns.

    Rows with a null id cannot be distinguished from each other, so all of them are kept.
    """
    join = JaccardJoin(docs, width, percent)
    _, deduplicated = split_by_ids(
        join.documents,
        join.components().filter("doc_id != component_id").select("doc_id"),
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and exact-duplicate class."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def _prune_prefix_entries(prefixes: DataFrame) -> DataFrame:
    """Drop prefix entries whose bucket's size bounds rule out a match with any other component.

    A large cluster of near duplicates has many members that were edited too heavily to match. Each is a
    singleton component that every other member would otherwise be compared against.
    """
    buckets = prefixes.groupBy("token").agg(
        F.expr("min(component) < max(component) AS is_mixed"),
        F.expr("min(size) FILTER (WHERE reach >= size) AS smallest"),
        F.expr("max(reach) FILTER (WHERE reach >= size) AS furthest"),
    )
    with_bounds = lookup(prefixes, buckets.filter("is_mixed"), "token")
    return with_bounds.filter("reach >= smallest AND size <= furthest").select(
        prefixes.columns
    )


def _folded(sketch: str, n_words: int | str, place: int | str) -> str:
    """Build the SQL for the word at index `place` of a sketch XOR-folded down to `n_words` words."""
    return f"aggregate(sequence({place}, size({sketch}) - 1, {n_words}), 0L, (word, at) -> word ^ {sketch}[at])"


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup(rows, roots, "class_id", "node")
        .withColumn("component", F.coalesce("root", "class_id"))
        .drop("root")
    )


def _get_candidate_pairs(joined: DataFrame) -> DataFrame:
    """Return the distinct pairs (`a` < `b`) that pass the size filter in a join of `ours` and `theirs`."""
    candidates = joined.filter(f"ours.class_id != theirs.class_id AND {_WITHIN_REACH}")
    ids = "ours.class_id, theirs.class_id"
    return candidates.selectExpr(
        f"least({ids}) AS a", f"greatest({ids}) AS b"
    ).distinct()
