"""Train a toxicity classifier with positive-unlabelled (PU) learning and score a corpus.

Reports identify toxic documents, but there are no verified negatives. The classifier is therefore fitted on confirmed
positives and a sample of the whole corpus (see ``positive_unlabelled``). Its features are a text's distinct words
and their prefixes, which generalise across inflections. Spark counts the features and selects those that are
significantly more frequent in confirmed documents. Scoring takes a single scan with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    log,
    nvl,
    try_divide,
    xxhash64,
)

from quayside.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    slice_batches,
    sum_per_list,
    preaggregate_counts,
)
from quayside.llm.corpus import select_text_columns, text_or_empty
from quayside.llm.positive_unlabelled import TrainingExamples, fit_weights, sigmoid
from quayside.llm.words import WordSpans, is_punctuation, find_lowercase_words, mix64
from quayside.llm.workspace import Workspace
from quayside.operators.selection import sample_by_key

# Prefix lengths, in bytes, used as features in addition to the full word.
STEM_LENGTHS = (4, 5, 6)
# A stem counts once per distinct word, up to this cap, so that document length alone does not inflate the score.
SATURATION = 3
# Minimum log-likelihood ratio for selecting a feature. About one in 30,000 reaches it by chance.
MIN_EVIDENCE = 8.0
# Minimum estimated fraction of a feature's occurrences that are in toxic documents.
MIN_PRECISION = 0.5

_PRIOR_LIMITS = (1e-6, 1 - 1e-6)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return a toxicity score from 0 to 1 for each row's full ``text``. Null or empty text scores lowest."""

        @arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = pd.Index(self.features)
            for batch in slice_batches(
                (pa.record_batch({"text": column}) for column in columns), "text"
            ):
                feature_indices, offsets = _extract_known_features(
                    batch["text"], vocabulary
                )
                yield pa.array(
                    sigmoid(
                        self.bias + sum_per_list(self.weights[feature_indices], offsets)
                    )
                )

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each reference.
        return toxicity.asNondeterministic()(text_or_empty())

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` and ``predicted`` label (1 if the score is at least 0.5).

        Rows are not deduplicated. Rows with a null id are dropped, other columns are ignored, and empty input gives
        empty output.
        """
        scored = select_text_columns(docs).select("doc_id", self.score().alias("score"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def estimate_class_prior(labels: DataFrame) -> float:
    """Estimate the toxic fraction from a random sample's ``labels`` (``toxic``: 1, 0 or null). Return 0 if none."""
    return labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0


def fit_toxicity(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    max_confirmed: int = 20_000,
    max_unlabelled: int = 100_000,
    max_features: int = 8192,
) -> ToxicityModel:
    """Fit a model with ``confirmed_ids`` (``doc_id``) as positives and ``prior`` as the corpus's toxic fraction.

    Up to ``max_confirmed`` positives and ``max_unlabelled`` corpus documents are sampled by id hash. Only their feature
    lists, restricted to ``max_features`` features, are collected to the driver. Duplicate ids count once, and ids with
    no matching document are ignored. If there are no confirmed documents, every text is scored at the prior.
    """
    prior = min(max(prior, _PRIOR_LIMITS[0]), _PRIOR_LIMITS[1])
    workspace = Workspace(docs.sparkSession, "toxicity")
    sample = workspace.save(
        _sample_training_docs(
            select_text_columns(docs), confirmed_ids, max_confirmed, max_unlabelled
        )
    )
    features = _select_features(workspace, sample.rows, prior, max_features)
    weights = np.empty(0)
    bias = math.log(prior / (1 - prior))
    if len(features):
        weights, bias = fit_weights(
            _build_training_examples(sample.rows, features), len(features), prior
        )
    workspace.discard(sample)
    return ToxicityModel(features, weights, bias)


def _sample_training_docs(
    docs: DataFrame, confirmed_ids: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    def sample_ids(ids: DataFrame, sample_size: int, is_positive: bool) -> DataFrame:
        # Sample first: a limit alone would send up to sample_size ids from every partition to a single task.
        approx_sample = sample_by_key(
            ids, "doc_id", sample_size / max(ids.count(), sample_size)
        )
        return (
            approx_sample.orderBy(xxhash64("doc_id"))
            .limit(sample_size)
            .withColumn("positive", lit(is_positive))
        )

    ids = docs.select("doc_id")
    positives = sample_ids(
        ids.join(confirmed_ids.select("doc_id"), "doc_id", "left_semi"),
        max_confirmed,
        True,
    )
    by_doc = positives.union(sample_ids(ids, max_unlabelled, False)).groupBy("doc_id")
    sampled_ids = by_doc.agg(
        bool_or("positive").alias("positive"),
        (~bool_and("positive")).alias("unlabelled"),
    )
    return docs.join(broadcast(sampled_ids), "doc_id")


def _select_features(
    workspace: Workspace, sample: DataFrame, prior: float, limit: int
) -> np.ndarray:
    """Select up to ``limit`` features over-represented in confirmed documents, ranked by log-likelihood ratio."""

    def count_with_label(docs: DataFrame, label: int) -> DataFrame:
        counts = docs.select("text").mapInArrow(
            _count_features, "feature long, count long"
        )
        return counts.withColumn("hits", col("count") * label)

    partial_counts = count_with_label(sample.where("positive"), 1).union(
        count_with_label(sample.where("NOT positive"), 0)
    )
    total_counts = partial_counts.groupBy("feature").agg(
        F.sum("count").alias("count"), F.sum("hits").alias("hits")
    )
    counts = workspace.save(
        total_counts, share=try_divide(F.sum("hits"), F.sum("count"))
    )
    base_rate, selected = counts.measures["share"], []
    if base_rate and base_rate < 1:
        count = col("count")
        positive_count = col("hits")
        unlabelled_count = expr("count - hits")
        log_likelihood_ratio = positive_count * log(
            positive_count / count / base_rate
        ) + nvl(
            unlabelled_count * log(unlabelled_count / count / (1 - base_rate)), lit(0)
        )
        # A feature exclusive to toxic documents has the same confirmation rate as those documents.
        min_positive_rate = max(base_rate, MIN_PRECISION * min(1.0, base_rate / prior))
        significant = counts.rows.where(
            (positive_count > min_positive_rate * count)
            & (log_likelihood_ratio >= MIN_EVIDENCE)
        )
        selected = (
            significant.orderBy(log_likelihood_ratio.desc(), "feature")
            .limit(limit)
            .collect()
        )
    workspace.discard(counts)
    return np.array([row.feature for row in selected], np.int64)


def _build_training_examples(
    sample: DataFrame, features: np.ndarray
) -> TrainingExamples:
    schema = "doc_id long, positive boolean, unlabelled boolean, present array<int>"
    doc_features = sample.mapInArrow(partial(_list_features, features=features), schema)
    deduplicated = doc_features.groupBy("doc_id", "positive", "unlabelled").agg(
        F.max("present").alias("present")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    feature_indices = table["present"].combine_chunks()
    columns = (
        pc.list_parent_indices(feature_indices),
        feature_indices.flatten(),
        table["positive"],
        table["unlabelled"],
    )
    return TrainingExamples(*(column.to_numpy() for column in columns))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word and prefix hashes of each text's distinct words, and the per-text offsets."""
    words = find_lowercase_words(texts, is_punctuation)
    word_hashes = words.hashes()
    first_indices = np.flatnonzero(
        ~pd.Index(
            word_hashes
            + mix64(sizes_to_parent_indices(np.diff(words.offsets)).view(np.uint64))
        ).duplicated()
    )
    words = WordSpans(
        words.data,
        words.starts[first_indices],
        words.sizes[first_indices],
        np.searchsorted(first_indices, words.offsets),
    )
    features = np.column_stack(
        [word_hashes[first_indices], *map(words.hashes, STEM_LENGTHS)]
    ).view(np.int64)
    is_valid = words.sizes[:, None] > (0, *STEM_LENGTHS)
    return features[is_valid], sizes_to_offsets(is_valid.sum(axis=1))[words.offsets]


def _extract_known_features(
    texts: pa.Array, known: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices into ``known``, each at most ``SATURATION`` times per text, and the per-text offsets."""
    features, offsets = _extract_features(texts)
    feature_indices = known.get_indexer(features)
    packed_keys = np.sort(
        (sizes_to_parent_indices(np.diff(offsets)) << 32 | feature_indices)[
            feature_indices >= 0
        ]
    )
    packed_keys = np.delete(
        packed_keys,
        np.flatnonzero(packed_keys[:-SATURATION] == packed_keys[SATURATION:]),
    )
    return (packed_keys & 0xFFFFFFFF).astype(np.int32), np.searchsorted(
        packed_keys >> 32, np.arange(len(offsets))
    )


def _count_features(batches) -> Iterator[pa.RecordBatch]:
    return preaggregate_counts(
        (
            _extract_features(batch["text"])[0]
            for batch in slice_batches(batches, "text")
        ),
        "feature",
    )


def _list_features(batches, features: np.ndarray) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(features)
    for batch in slice_batches(batches, "text"):
        yield batch.drop_columns("text").append_column(
            "present",
            to_list_array(*_extract_known_features(batch["text"], vocabulary)),
        )
