"""Train a variable-order word language model on a corpus, and use it to score documents.

Every word in the corpus is counted and becomes a symbol in a suffix tree. The tree is built level by level: Spark
counts the words following each candidate context across all documents, and keeps a context if that distribution
differs enough from its suffix's prediction. The word counts and the tree both grow with the corpus and stay
distributed. Their most frequent entries are broadcast, and the rest are looked up in the distributed tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
)

from quayside.llm.batches import (
    to_binary_array,
    to_list_array,
    slice_batches,
    sum_per_list,
    preaggregate_counts,
)
from quayside.llm.corpus import select_text_columns
from quayside.llm.hashed_tables import HotKeyLookup
from quayside.llm.packed_sums import packed_sums
from quayside.llm.suffix_tree import END_SYMBOL, SuffixTreeBuilder, iter_ngrams
from quayside.llm.words import find_lowercase_words
from quayside.llm.workspace import CachedBroadcast, Workspace
from quayside.plans.scratch import MaterializedResult

_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, gain double, words array<long>, grams binary"


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree settings. Contexts and their next words need ``min_count`` occurrences, regardless of corpus size."""

    depth: int = 4
    min_count: int = 4
    # Maximum weight of the suffix's prediction when smoothing a context's own, in observations.
    prior_strength: float = 200.0
    # A context is kept if its divergence times its count exceeds this, in nats per stored symbol.
    penalty: float = 2.0
    # Maximum number of the most frequent words and tree n-grams to broadcast for task-local lookups.
    # Neither limit affects scores.
    broadcast_words: int = 1 << 21
    broadcast_grams: int = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the count of each ``word`` (a 64-bit hash) among the ``train_tokens``, and the suffix tree."""

    vocabulary: MaterializedResult
    train_tokens: int
    tree: MaterializedResult
    depth: int
    hot_words: CachedBroadcast
    hot_grams: CachedBroadcast

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens`` (words plus an end token), ``n_known`` (tokens seen in training),
        ``base_score`` and ``score``: the text's log10 probability under the add-one unigram model and under the tree.

        Null and empty text consist of only the end token. Duplicate rows are each scored. Rows with a null id are
        dropped, other columns are ignored, and empty input produces empty output.
        """
        score_batches = partial(
            _compute_partial_scores,
            hot_words=self.hot_words,
            hot_grams=self.hot_grams,
            depth=self.depth,
        )
        with_row_ids = (
            select_text_columns(docs)
            .mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA)
            .withColumn("row", monotonically_increasing_id())
        )
        workspace = Workspace(docs.sparkSession, "scores")
        materialized = workspace.save(
            with_row_ids, grams=expr("nvl(sum(length(grams) DIV 8), 0)")
        )
        partial_scores = materialized.rows
        word_scores = (
            partial_scores.select("row", explode("words").alias("word"))
            .join(self.vocabulary.rows, "word")
            .groupBy("row")
            .agg(
                count("*").alias("more_known"),
                F.sum(log10(col("count") + 1)).alias("more_logs"),
            )
        )
        key_lists = partial_scores.selectExpr("row", "grams AS keys")
        weights = self.tree.rows.selectExpr("gram AS key", "weight AS value")
        ngram_gains = packed_sums(
            workspace,
            key_lists,
            weights,
            materialized.measures["grams"] + self.tree.size,
        ).toDF("row", "more_gain")
        log_denominator = math.log10(self.train_tokens + self.vocabulary.size + 1)
        base_score = (
            col("log_counts")
            + coalesce("more_logs", lit(0.0))
            - col("n_tokens") * log_denominator
        )
        joined = partial_scores.join(word_scores, "row", "left").join(
            ngram_gains, "row", "left"
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("more_known", lit(0))).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain") + coalesce("more_gain", lit(0.0))).alias("score"),
        )


def fit_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit a model on the full texts. Text is split on ASCII whitespace, with A to Z lowercased.

    Null text is treated as empty, duplicate rows are each counted, and rows with a null id are dropped. A model fitted
    on empty input scores every text as 0.
    """
    spark = docs.sparkSession
    docs = select_text_columns(docs).select("text")
    workspace = Workspace(spark, "language-model")
    counts = (
        docs.mapInArrow(_count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = workspace.save(counts, tokens=F.sum("count"))
    num_tokens = vocabulary.measures["tokens"] or 0
    probability = (col("count") + 1) / (num_tokens + vocabulary.size + 1)
    root = vocabulary.rows.select(
        col("word").alias("gram"), "count", probability.alias("probability")
    )
    builder = SuffixTreeBuilder(
        workspace,
        docs,
        _read_words,
        num_tokens,
        settings.min_count,
        settings.prior_strength,
        settings.penalty,
    )
    tree = builder.tree(root, settings.depth)
    hot_words = CachedBroadcast(
        spark, HotKeyLookup(vocabulary, "word", "count", settings.broadcast_words)
    )
    hot_grams = CachedBroadcast(
        spark, HotKeyLookup(tree, "gram", "weight", settings.broadcast_grams)
    )
    return LanguageModel(
        vocabulary, num_tokens, tree, settings.depth, hot_words, hot_grams
    )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by an end token, and the offsets of the text boundaries."""
    words = find_lowercase_words(batch["text"])
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], END_SYMBOL)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _read_words(batches) -> Iterator[np.ndarray]:
    return (_tokenize_batch(batch)[0] for batch in slice_batches(batches, "text"))


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    return preaggregate_counts(_read_words(batches), "word")


def _compute_partial_scores(
    batches, hot_words: CachedBroadcast, hot_grams: CachedBroadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores from the broadcast tables, and emit the remaining ``words`` and ``grams`` for lookup."""
    for batch in slice_batches(batches, "text"):
        tokens, offsets = _tokenize_batch(batch)
        counts, word_misses = hot_words.value.look_up(tokens)
        ngrams, is_complete = (
            np.column_stack(columns).ravel()
            for columns in zip(*iter_ngrams(tokens, depth + 1))
        )
        indices = np.flatnonzero(is_complete)
        ngrams = ngrams[indices]
        ngram_offsets = np.searchsorted(indices, offsets * (depth + 1))
        weights, ngram_misses = hot_grams.value.look_up(ngrams)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_list(np.sign(counts), offsets),
                "log_counts": sum_per_list(np.log10(counts + 1), offsets),
                "gain": sum_per_list(weights, ngram_offsets),
                "words": to_list_array(
                    tokens[word_misses], np.searchsorted(word_misses, offsets)
                ),
                "grams": to_binary_array(
                    ngrams[ngram_misses], np.searchsorted(ngram_misses, ngram_offsets)
                ),
            }
        )
