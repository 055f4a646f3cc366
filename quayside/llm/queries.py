"""Predefined jobs over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, length, lit, sha2, size, transform

from quayside.llm.corpus import assign_fold, read_table
from quayside.llm.exact_dedup import find_exact_duplicates
from quayside.llm.jaccard_join import JaccardJoin
from quayside.llm.language_model import fit_language_model
from quayside.llm.mixing import fit_mixture, infer_topic
from quayside.llm.pseudonyms import pseudonymise
from quayside.llm.repeats import remove_repeats
from quayside.llm.segment_search import filter_finite_vectors, top_k_search
from quayside.llm.square_packing import pack_by_sum_of_squares
from quayside.llm.token_matrices import SequenceLayout, write_matrices
from quayside.llm.tokens import resolve_tokenizer_path
from quayside.llm.toxicity import ToxicityModel, estimate_class_prior, fit_toxicity
from quayside.plans.scratch import create_scratch_folder

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.quayside.pseudonym.secret"
_DEMO_SECRET = "a public key that is only good for trying the job out"

# Downweight large sources and languages in favour of small ones; leave topic proportions almost unchanged.
MIXTURE_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
MIXTURE_SAMPLE_FRACTION = 0.6

log = logging.getLogger(__name__)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, after normalising whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (four-word shingle Jaccard >= 0.85)."""
    return JaccardJoin(
        read_table(spark, sf_dir, "documents"), words=4, threshold=0.85
    ).components()


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more, returning per-document removal counts and a hash of the remaining text."""
    return remove_repeats(read_table(spark, sf_dir, "documents"), shortest=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on six of seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = assign_fold(7) == 2
    model = fit_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a classifier with the toxic labels as positives. Other labels are only used for the class prior."""
    return fit_toxicity(
        docs, labels.filter(col("toxic") == 1), estimate_class_prior(labels)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels from four of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = assign_fold(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    return model.classify(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymise the PII in every document using the key in ``spark.quayside.pseudonym.secret``."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    pseudonymised = pseudonymise(
        read_table(spark, sf_dir, "documents"), (key or _DEMO_SECRET).encode()
    )
    return pseudonymised.withColumn("n_replaced", size("findings"))


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, quantising components in steps of 1/64."""
    quantised = transform("embedding", lambda x: floor(x.cast("double") * 64))
    vectors = filter_finite_vectors(read_table(spark, sf_dir, "embeddings")).select(
        "vec_id", quantised.alias("embedding")
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def sample_balanced_mixture(docs: DataFrame) -> DataFrame:
    """Sample documents by raking to ``MIXTURE_TARGETS``, adding ``topic``, ``n_tokens`` and ``probability``."""
    docs = docs.withColumn("topic", infer_topic())
    return fit_mixture(docs, MIXTURE_TARGETS, MIXTURE_SAMPLE_FRACTION).sample(docs)


def balanced_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample documents for a budget of 60% of the tokens, rebalanced by source, language and topic."""
    sample = sample_balanced_mixture(read_table(spark, sf_dir, "documents"))
    return sample.select("doc_id", "source", "lang", "topic", "n_tokens", "probability")


def planned(docs: DataFrame) -> DataFrame:
    """Pack document chunks into sequences of 4,096 word-level tokens."""
    return pack_by_sum_of_squares(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), capacity=4096, end_id=1
    )


def sequence_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each chunk's sequence and offset, heuristically minimising the number of 4,096-token sequences."""
    return planned(read_table(spark, sf_dir, "documents"))


def packed_token_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to the shared scratch folder as rows of 2,048 byte-level token ids and read them back."""
    docs = read_table(spark, sf_dir, "documents")
    path = f"{create_scratch_folder(spark, 'matrices')}/sequences"
    return write_matrices(
        docs,
        path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        SequenceLayout(2048, end_id=50256, pad_id=50256),
    )
