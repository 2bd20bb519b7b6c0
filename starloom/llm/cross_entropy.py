"""Score documents by how much better a target language model predicts them than a background model.

This is the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010). Both models are word bigram models with the same vocabulary, taken from the
target, and the same smoothing:

    P(w | v) = (max(count(v w) - 1, 0) + distinct successors(v) * P(w)) / count(v)

where P(w) is the add-one unigram estimate. A bigram seen only once is discounted to zero, so a
document in the training data does not inflate its own score.

Every token in a text starts one bigram and ends another. The loss therefore decomposes into a sum of
per-token backoff terms, minus a correction for each bigram with a nonzero discounted count, and the
two can be looked up independently.

The vocabulary contains every word that occurs at least twice in the target, and the bigram counts
cover all text. Both stay in distributed tables. Only hot words and bigrams, those above a relative
frequency threshold, are sent to every task, so their number is bounded by the inverse of that
threshold. Tasks resolve them map-side, which also keeps hot keys from skewing the shuffles that look
up the remaining (cold) keys. The hot/cold split does not affect scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sums_by_key,
)
from starloom.llm.batches import map_slices
from starloom.llm.parcels import (
    SLOT_ENTRIES,
    group_by_slot,
    packed_schema,
    pack_by_slot,
    compute_slot_count,
    hash_to_slot,
    unpack_column,
)
from starloom.llm.tables import is_held_out, read_table, split_by_ids, training_labels
from starloom.llm.words import mixed, word_hashes
from starloom.operators.columns import drop_null_rows
from starloom.operators.joins import lookup
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)

# A word is hot if its relative frequency across both tables exceeds the inverse of this value.
RAREST_HOT_WORD = 2**21
# A bigram is hot if its relative frequency in the background exceeds the inverse of this value.
RAREST_HOT_PAIR = 2**21

_BOUNDARY, _UNKNOWN, _FIRST_WORD = range(3)
# Losses are summed as fixed-point integers, so scores do not depend on summation order.
# Each token has two rounded terms, with a combined error of at most 2^-21 bits.
_UNITS_PER_BIT = 2**21
# A bigram is encoded as `left * _STRIDE + right`. An unresolved word is its hash with the sign bit set.
_STRIDE, _SIGN_BIT = 2**32, -(2**63)
_BYTES_PER_TOKEN = 5
_SIDES = ("target", "background")
_COUNTS = ("pair", *_SIDES)
_LOSSES = ("doc_id", "n_tokens", *_SIDES)
_WORDS = ("word", "token")
_OPEN_PAIRS = ("before", "after", "holder")
_AMOUNTS = ("key", *_SIDES)

# Batches of parallel arrays: bigrams and the id of the document or corpus each came from (`holder`).
_DocBigramBatches = Iterable[tuple[np.ndarray, np.ndarray]]


class CrossEntropyScorer:
    """Target and background models fitted on the `text` column of two tables. Null texts are treated as empty.

    Tokens are words and ASCII punctuation marks, with A-Z lowercased, followed by an end-of-text
    marker. `counts` holds each bigram (`pair`) with its count in `target` and `background`.
    """

    def __init__(
        self,
        target: DataFrame,
        background: DataFrame,
        max_hot_words: int = RAREST_HOT_WORD,
    ):
        spark = target.sparkSession
        texts = target.selectExpr("0L AS holder", "text").union(
            background.selectExpr("1L AS holder", "text")
        )
        num_slots = self._slots = compute_slot_count(
            spark, _estimate_token_count(texts)
        )

        def count_bigrams(batches: _DocBigramBatches) -> Iterator[pa.RecordBatch]:
            for signed in _rebatch_arrays(
                np.where(corpus_ids == 0, ~bigrams, bigrams)
                for bigrams, corpus_ids in batches
            ):
                keys, counts = np.unique(signed, return_counts=True)
                is_target = keys < 0
                yield _pack_arrays_by_key(
                    num_slots,
                    _COUNTS,
                    np.maximum(keys, ~keys),
                    counts * is_target,
                    counts * ~is_target,
                )

        with releasing_shuffles(spark):
            self._vocabulary = _build_vocabulary(texts, max_hot_words, num_slots)
            bigram_counts = _totals(
                self._vocabulary.map_pairs(texts, count_bigrams, _COUNTS, num_slots),
                _COUNTS,
            )
            self.counts, totals = materialize_with_metrics(
                bigram_counts, **{side: F.sum(side) for side in _SIDES}
            )
            self._amounts = materialize(
                _compute_loss_terms(self.counts, totals, self._vocabulary)
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `n_tokens`, the bits per token under each model, and their `difference` for each `doc_id`.

        A lower difference means the document is more similar to the target. A text without words has
        zero tokens and null scores. Rows with a null id are dropped, and rows that share an id are scored
        together as one document. Only `doc_id` and `text` are read.
        """
        num_slots = max(
            self._slots,
            compute_slot_count(docs.sparkSession, _estimate_token_count(docs)),
        )
        hot_terms = self._amounts.where("is_hot").toArrow()
        hot_keys = pd.Index(hot_terms["key"].to_numpy())
        hot_losses = _append_zero_column(
            np.stack([hot_terms[side].to_numpy() for side in _SIDES])
        ).astype(np.int32)

        def score_hot_keys(batches: _DocBigramBatches) -> Iterator[pa.RecordBatch]:
            for bigrams, doc_ids in batches:
                losses = np.zeros((len(_SIDES), len(bigrams)), np.int64)
                for keys in (bigrams, ~(bigrams % _STRIDE)):
                    indices = hot_keys.get_indexer(keys)
                    losses += hot_losses.take(indices, axis=1)
                    yield _pack_arrays_by_key(
                        num_slots,
                        ("key", "holder"),
                        keys[indices < 0],
                        doc_ids[indices < 0],
                    )
                yield _pack_arrays_by_key(
                    num_slots,
                    _LOSSES,
                    *sums_by_key(doc_ids, np.ones_like(doc_ids), *losses),
                )

        def score_cold_keys(packed: pa.Table, terms: pa.Table) -> pa.Table:
            indices = pd.Index(unpack_column(terms, "key")).get_indexer(
                unpack_column(packed, "key")
            )
            doc_ids, indices = (
                unpack_column(packed, "holder")[indices >= 0],
                indices[indices >= 0],
            )
            cold_losses = (
                doc_ids,
                np.zeros_like(doc_ids),
                *(unpack_column(terms, side)[indices] for side in _SIDES),
            )
            combined = (
                np.concatenate([unpack_column(packed, name), values])
                for name, values in zip(_LOSSES, cold_losses)
            )
            return pa.table(
                _pack_arrays_by_key(num_slots, _LOSSES, *sums_by_key(*combined))
            )

        valid_docs = drop_null_rows(docs, "doc_id").selectExpr(
            "bigint(doc_id) AS holder", "text"
        )
        packed = self._vocabulary.map_pairs(
            valid_docs,
            score_hot_keys,
            (*_LOSSES, "key", "holder"),
            num_slots,
            by_holder=True,
        )
        cold_terms = _pack_table_by_key(
            self._amounts.where("NOT is_hot"), _AMOUNTS, num_slots
        )
        partial_losses = (
            group_by_slot(packed)
            .cogroup(group_by_slot(cold_terms))
            .applyInArrow(score_cold_keys, packed_schema(*_LOSSES))
        )
        # Texts without words produce no bigrams, so add rows of zeros to keep them in the output.
        zero_losses = valid_docs.selectExpr(
            "holder AS doc_id", *(f"0L AS {name}" for name in _LOSSES[1:])
        )
        denominator = f"nullif(n_tokens * {_UNITS_PER_BIT}, 0)"
        return _totals(
            partial_losses.union(_pack_table_by_key(zero_losses, _LOSSES, num_slots)),
            _LOSSES,
        ).selectExpr(
            "doc_id",
            "n_tokens",
            *(f"{side} / {denominator} AS {side}_bits" for side in _SIDES),
            f"(target - background) / {denominator} AS difference",
        )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with the documents labelled as good as target and the full corpus as background.

    Documents that are `held_out` are excluded from the target regardless of their label.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good_docs, _ = split_by_ids(
        docs, training_labels(spark, data_dir).where("quality = 1").select("doc_id")
    )
    with releasing_shuffles(spark):
        target = materialize(good_docs)
    return (
        CrossEntropyScorer(target, docs)
        .score(docs)
        .withColumn("held_out", is_held_out())
    )


@dataclass(frozen=True)
class _HotVocabulary:
    """Frequent words and their token ids. Those outside the target vocabulary map to the unknown token."""

    words: pd.Index
    tokens: np.ndarray

    def pairs(self, rows: pa.RecordBatch, is_open: bool) -> tuple[np.ndarray, ...]:
        """Return (left, right, source id) arrays for bigrams with a cold word if `is_open`, else for the rest."""
        words, word_offsets = _hash_tokens(rows["text"])
        counts = np.diff(word_offsets)
        offsets = lengths_to_offsets(counts + (counts > 0))
        tokens = np.full(offsets[-1] + 1, _BOUNDARY)
        indices = self.words.get_indexer(words)
        words[indices >= 0] = self.tokens[indices[indices >= 0]]
        tokens[concat_ranges(offsets[:-1] + 1, counts)] = words
        mask = ((tokens[:-1] | tokens[1:]) < 0) == is_open
        return (
            tokens[:-1][mask],
            tokens[1:][mask],
            rows["holder"].to_numpy()[offsets_to_row_indices(offsets)[mask]],
        )


@dataclass(frozen=True)
class _Vocabulary:
    """A vocabulary of `size` tokens. Ids from `first_cold` upward are in `cold`, a table of `word` and `token`."""

    hot: _HotVocabulary
    cold: DataFrame
    first_cold: int
    size: int

    def map_pairs(
        self,
        texts: DataFrame,
        kernel: Callable[[_DocBigramBatches], Iterator[pa.RecordBatch]],
        names: tuple[str, ...],
        num_slots: int,
        by_holder: bool = False,
    ) -> DataFrame:
        """Apply `kernel` to all bigrams and their `holder`, returning packed rows that each fill a subset of `names`.

        Bigrams of hot words are processed map-side. The rest go through two shuffles, each resolving one
        cold word. With `by_holder`, bigrams that need only one lookup are then partitioned by `holder`.
        """
        hot_vocab = self.hot
        schema = pa.schema({"slot": pa.int32(), **dict.fromkeys(names, pa.binary())})

        def apply_kernel(batches: _DocBigramBatches) -> Iterator[pa.RecordBatch]:
            for batch in kernel(batches):
                present, nulls = batch.schema.names, pa.nulls(len(batch), pa.binary())
                yield pa.record_batch(
                    [
                        batch[name] if name in present else nulls
                        for name in schema.names
                    ],
                    schema,
                )

        def process_resolved(
            slices: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            resolved = (hot_vocab.pairs(rows, is_open=False) for rows in slices)
            return apply_kernel(
                (left * _STRIDE + right, source_ids)
                for left, right, source_ids in resolved
            )

        def pack_unresolved(
            slices: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for left, right, source_ids in (
                hot_vocab.pairs(rows, is_open=True) for rows in slices
            ):
                yield pack_bigrams(np.minimum(left, right), left, right, source_ids)

        def pack_bigrams(keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
            return pack_by_slot(
                hash_to_slot(mixed(keys), num_slots), **dict(zip(_OPEN_PAIRS, columns))
            )

        def run_first_lookup(packed: pa.Table, words: pa.Table) -> pa.Table:
            lookup_keys, left, right, source_ids = _resolve_bigram_tokens(packed, words)
            next_keys = np.minimum(left, right)
            return pa.table(
                pack_bigrams(
                    np.where(
                        next_keys < 0,
                        next_keys,
                        source_ids if by_holder else lookup_keys,
                    ),
                    left,
                    right,
                    source_ids,
                )
            )

        def run_second_lookup(packed: pa.Table, words: pa.Table) -> pa.Table:
            _, left, right, source_ids = _resolve_bigram_tokens(packed, words)
            return pa.Table.from_batches(
                apply_kernel([(left * _STRIDE + right, source_ids)]), schema
            )

        cold_rows = map_slices(
            texts, pack_unresolved, packed_schema(*_OPEN_PAIRS), "holder"
        )
        for lookup_fn, columns in (
            (run_first_lookup, _OPEN_PAIRS),
            (run_second_lookup, names),
        ):
            cold_vocab = group_by_slot(_pack_table_by_key(self.cold, _WORDS, num_slots))
            cold_rows = (
                group_by_slot(cold_rows)
                .cogroup(cold_vocab)
                .applyInArrow(lookup_fn, packed_schema(*columns))
            )
        return map_slices(
            texts, process_resolved, packed_schema(*names), "holder"
        ).union(cold_rows)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts, split_punctuation=True)
    return hashes.view(np.int64) | _SIGN_BIT, offsets


def _resolve_bigram_tokens(packed: pa.Table, words: pa.Table) -> tuple[np.ndarray, ...]:
    """Look up each bigram's smaller element if unresolved, and return (lookup key, left, right, source id) arrays."""
    left, right, source_ids = (unpack_column(packed, name) for name in _OPEN_PAIRS)
    keys = np.minimum(left, right)
    tokens = np.append(unpack_column(words, "token"), _UNKNOWN)[
        pd.Index(unpack_column(words, "word")).get_indexer(keys)
    ]
    return (
        keys,
        *(
            np.where((values == keys) & (keys < 0), tokens, values)
            for values in (left, right)
        ),
        source_ids,
    )


def _build_vocabulary(
    texts: DataFrame, max_hot_words: int, num_slots: int
) -> _Vocabulary:
    def count_words(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _rebatch_arrays(_hash_tokens(rows["text"])[0] for rows in slices):
            yield pa.record_batch(
                list(np.unique(words, return_counts=True)), ["word", "n"]
            )

    target, background = (
        map_slices(
            texts.where(f"holder = {side}"), count_words, "word bigint, n bigint"
        )
        for side in (0, 1)
    )
    partial_counts = target.withColumn("in_target", F.col("n")).union(
        background.withColumn("in_target", F.lit(0))
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.expr("sum(n) AS n"), F.expr("sum(in_target) > 1 AS is_known")
    )
    words, metrics = materialize_with_metrics(
        word_counts, total=F.sum("n"), known=F.count_if("is_known")
    )
    is_hot = F.col("n") > (metrics["total"] or 0) // max_hot_words

    hot_words = (
        words.where(is_hot)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    is_known = hot_words["is_known"].to_numpy()
    tokens = np.where(is_known, np.cumsum(is_known) + _FIRST_WORD - 1, _UNKNOWN).astype(
        np.int32
    )
    first_cold = _FIRST_WORD + int(is_known.sum())
    # Assign ids round-robin across partitions. Each id must fit in its half of an encoded bigram.
    id_expr = f"{first_cold} + monotonically_increasing_id() % {2**33} * {num_slots} + spark_partition_id()"
    cold_words = (
        words.where(F.col("is_known") & ~is_hot)
        .repartition(num_slots, "word")
        .withColumn("token", F.expr(id_expr))
    )
    cold_vocab = cold_words.selectExpr(
        "word",
        f"IF(token < {_STRIDE // 2}, token, raise_error('too many words')) AS token",
    )
    hot_vocab = _HotVocabulary(pd.Index(hot_words["word"].to_numpy()), tokens)
    return _Vocabulary(
        hot_vocab,
        materialize(cold_vocab),
        first_cold,
        _FIRST_WORD + (metrics["known"] or 0),
    )


def _compute_loss_terms(
    counts: DataFrame, totals: dict, vocabulary: _Vocabulary
) -> DataFrame:
    """Compute the loss contribution of each `key` under each model, along with an `is_hot` flag.

    A key is either a bigram with a nonzero discounted count or the bitwise complement of a token id.
    An unseen token is treated as having one occurrence and one successor.
    """
    special_tokens = counts.sparkSession.range(_FIRST_WORD, numPartitions=1).selectExpr(
        "id", "0L AS target", "0L AS background"
    )
    contexts = counts.selectExpr(f"pair DIV {_STRIDE} AS token", *_SIDES).union(
        special_tokens
    )
    count_aggs = [F.sum(side).alias(f"{side}_count") for side in _SIDES]
    successor_aggs = [
        F.expr(f"greatest(count_if({side} > 0), 1) AS {side}_followers")
        for side in _SIDES
    ]
    token_stats = materialize(
        contexts.groupBy("token").agg(*count_aggs, *successor_aggs)
    )

    repeated_bigrams = counts.where("target > 1 OR background > 1")
    bigrams = repeated_bigrams.selectExpr(
        "*", f"pair DIV {_STRIDE} AS before", f"pair % {_STRIDE} AS after"
    )
    for join_key, stat in (("before", "followers"), ("after", "count")):
        bigrams = lookup(
            bigrams,
            token_stats.select("token", *(f"{side}_{stat}" for side in _SIDES)),
            join_key,
            "token",
        )

    token_exprs, bigram_exprs = [], []
    for side in _SIDES:
        backoff = f"({side}_followers * (({side}_count + 1) / {(totals[side] or 0) + vocabulary.size}))"
        loss_template = f"bigint(rint(-{_UNITS_PER_BIT} * log2({{}}))) AS {side}"
        token_exprs.append(
            loss_template.format(f"{backoff} / greatest({side}_count, 1)")
        )
        bigram_exprs.append(
            loss_template.format(f"1 + greatest({side} - 1, 0) / {backoff}")
        )
    is_hot = f"background > {(totals['background'] or 0) // RAREST_HOT_PAIR}"
    token_terms = token_stats.selectExpr(
        "~token AS key", *token_exprs, f"token < {vocabulary.first_cold} AS is_hot"
    )
    return token_terms.union(bigrams.selectExpr("pair", *bigram_exprs, is_hot))


def _pack_table_by_key(
    df: DataFrame, names: tuple[str, ...], num_slots: int
) -> DataFrame:
    """Pack the columns `names` into slots, hash-partitioned by the first column."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.column_stack([batch[name].to_numpy() for name in names])
            for batch in batches
        )
        return (
            _pack_arrays_by_key(num_slots, names, *np.ascontiguousarray(rows.T))
            for rows in _rebatch_arrays(arrays)
        )

    return df.select(*names).mapInArrow(pack_partition, packed_schema(*names))


def _pack_arrays_by_key(
    num_slots: int, names: Iterable[str], keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    return pack_by_slot(
        hash_to_slot(mixed(keys), num_slots), **dict(zip(names, (keys, *values)))
    )


def _totals(packed: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Group packed rows by the first column and sum the others, aggregating batches incrementally."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(0, np.int64)] * len(names)
        for rows in _rebatch_arrays(
            np.column_stack([unpack_column(batch, name) for name in names])
            for batch in batches
        ):
            totals = sums_by_key(*map(np.concatenate, zip(totals, rows.T)))
        yield pa.record_batch(dict(zip(names, totals)))

    return group_by_slot(packed).applyInArrow(
        sum_batches, ", ".join(f"{name} bigint" for name in names)
    )


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of about `SLOT_ENTRIES` values, so more entries can be combined per batch."""
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(chunk.size for chunk in buffer) >= SLOT_ENTRIES:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _append_zero_column(rows: np.ndarray) -> np.ndarray:
    """Append a column of zeros so that a lookup miss (index -1) returns zero."""
    return np.pad(rows, ((0, 0), (0, 1)))


def _estimate_token_count(docs: DataFrame) -> int:
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_PER_TOKEN
