"""Link texts that share most of their terms, regardless of the Hamming distance between their fingerprints.

Texts with a Jaccard similarity of 0.8 differ in about 10 of 64 bits, and a Hamming radius covering all
of them would also match unrelated texts. They are therefore matched on their terms: MinHash LSH banding
selects texts that may have a near duplicate, and those go through the exact Jaccard join. A pair at
0.8 matches in none of the bands with probability (1 - 0.8^3)^21, or 3 in 10 million.

This module uses only the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.jaccard import SIMILARITY_PERCENT, JaccardJoin
from starloom.llm.shingle_order import SKETCH_WORDS
from starloom.llm.simhash import extract_weighted_terms
from starloom.llm.tables import split_by_ids
from starloom.operators.joins import lookup, filter_by_ids
from starloom.sources.scratch import materialize

BANDS, BAND_HASHES = 21, 3

# Number of low bits in a token that hold the term hash. The higher bits hold its frequency rank.
_HASH_BITS = 56
# Each token flips the sketch bit indexed by its lowest bits.
_SKETCH_EXPR = f"""transform(sequence(0, {SKETCH_WORDS - 1}), n -> aggregate(tokens, 0L, (word, token) ->
    IF(shiftright(token, 6) % {SKETCH_WORDS} = n, word ^ shiftleft(1L, int(token % 64)), word)))"""


def find_near_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Return id pairs (`a`, `b`) connecting texts whose term sets have a Jaccard similarity of at least 0.8.

    `docs` must have one row per `doc_id`; only `doc_id` and `text` are read. Identical texts already
    share a fingerprint, so only the one with the smallest id is linked.
    """
    candidates, _ = split_by_ids(
        docs.select("doc_id", "text"), _find_lsh_candidates(docs)
    )
    duplicates = (
        _TermJaccardJoin(candidates).components().filter("doc_id != component_id")
    )
    return materialize(duplicates.selectExpr("component_id AS a", "doc_id AS b"))


class _TermJaccardJoin(JaccardJoin):
    """Jaccard join on the SimHash terms, building the ordered sets without Python UDFs."""

    def __init__(self, docs: DataFrame):
        hashed = extract_weighted_terms(docs).select(
            "key_0", F.shiftrightunsigned("hash", 64 - _HASH_BITS)
        )
        terms = materialize(hashed.toDF("class_id", "term").distinct())
        shared_terms = terms.groupBy("term").count().filter("count > 1")
        tokens = shared_terms.selectExpr(
            "term", f"shiftleft(bigint(2 * log2(count)), {_HASH_BITS}) | term AS token"
        )
        aggregations = F.count("*").alias("size"), F.sort_array(
            F.collect_list("token")
        ).alias("tokens")
        sets = lookup(terms, tokens, "term").groupBy("class_id").agg(*aggregations)
        self.documents = docs
        self._percent = SIMILARITY_PERCENT
        self._pivots = []
        candidates = sets.filter(f"100L * size(tokens) >= {SIMILARITY_PERCENT} * size")
        self._sets = materialize(
            candidates.selectExpr(
                "*", "size - size(tokens) AS own", f"{_SKETCH_EXPR} AS sketch"
            )
        )
        self.members = self._sets.selectExpr(
            "class_id AS doc_id", "size AS n_shingles", "class_id"
        )


def _find_lsh_candidates(docs: DataFrame) -> DataFrame:
    """Return the smallest `doc_id` of each distinct text that shares an LSH band with a different text."""
    seeds = range(BANDS * BAND_HASHES)
    minhashes = [
        F.expr(f"min(xxhash64({seed}, hash)) AS least_{seed}") for seed in seeds
    ]
    bands = F.array(
        *(
            F.xxhash64(*(f"least_{seed}" for seed in seeds[band::BANDS]))
            for band in range(BANDS)
        )
    )
    signatures = (
        extract_weighted_terms(docs).groupBy("key_0", "variant").agg(*minhashes)
    )
    unique_texts = materialize(
        signatures.groupBy("variant", bands.alias("bands")).agg(
            F.min("key_0").alias("doc_id")
        )
    )
    doc_bands = unique_texts.select("doc_id", F.explode("bands").alias("band"))
    shared_bands = doc_bands.groupBy("band").count().filter("count > 1").select("band")
    return filter_by_ids(doc_bands, shared_bands).select("doc_id").distinct()
