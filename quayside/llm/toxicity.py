"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and latent factors whose products score pairwise interactions. The model can
therefore learn that an insult combined with a group's name is toxic even when neither is on its own, which
a linear model cannot express.

Training uses a bounded sample of the labelled documents. Spark counts their terms and partitions the
examples into shards. In each pass, every shard trains from the same model and the parameters are averaged.

Texts are scored in full, without truncation. Null or empty texts are scored by the bias alone. Null labels
and labels with no matching document are ignored, a text with conflicting labels counts as toxic, and
duplicate texts count once. With no labels, every score is 0.5. Scores depend only on ``text``, and empty
input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from quayside.llm.arrays import iter_block_slices
from quayside.llm.factorization import FactorizationMachine, SparseVectors
from quayside.llm.terms import NUM_BUCKETS, hash_vectorize
from quayside.llm.workers import ship_package
from quayside.sources.scratch import scratch_tables

TOXICITY_THRESHOLD = 0.7

# Regularization strength: the weight of the prior relative to the total loss over all examples.
_PRIOR_WEIGHT = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``most_examples`` labelled documents are sampled, by a hash of their ids.

    The model keeps the ``most_terms`` most frequent terms, which bounds the data collected and broadcast.
    Each task holds about ``portion`` examples and trains on them for ``epochs`` epochs in each of the ``passes``.
    """

    most_examples: int = 30_000
    most_terms: int = 1 << 16
    factors: int = 8
    portion: int = 2048
    passes: int = 3
    epochs: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the hash bucket of each of its terms."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def term_numbers(self) -> np.ndarray:
        """Return a lookup array from hash bucket to term index, with -1 for unused buckets."""
        bucket_to_term = np.full(NUM_BUCKETS, -1, np.int32)
        bucket_to_term[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_term


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model. ``labels`` must have the columns ``doc_id`` and ``toxic`` (0 or 1)."""
    ship_package(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as materialize:
        sampled_labels = _sample_labels(
            materialize(_get_valid_labels(labels, docs)), config.most_examples
        )
        return _fit_model(
            materialize(_build_training_examples(docs, sampled_labels)), config
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column, the probability that the text is toxic. Requires no shuffle."""
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = broadcast_model.value.machine
        bucket_to_term = broadcast_model.value.term_numbers()
        for texts in batches:
            scores = np.zeros(len(texts))
            for block in iter_block_slices(texts):
                scores[block] = machine.probabilities(
                    hash_vectorize(texts[block]).renumbered(bucket_to_term)
                )
            yield pa.array(scores)

    return docs.withColumn("toxicity", toxicity("text"))


def _get_valid_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``label`` for each labelled document in ``docs``."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("label")
    ).dropna()
    return (
        binary_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest id hashes, pre-filtering to about twice that many before sorting."""
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    return (
        labels.filter(sample_key * labels.count() < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``digest``, ``label`` and deduplicated ``text``. Texts are stored because they are smaller than their vectors."""
    grouped_by_text = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text"))
    )
    return grouped_by_text.agg(F.max("label"), first("text")).toDF(
        "digest", "label", "text"
    )


def _fit_model(examples: DataFrame, config: TrainingConfig) -> ToxicityModel:
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    term_stats = (
        examples.mapInArrow(
            _count_terms, "bucket long, texts float, overall float, toxic float"
        )
        .groupBy("bucket")
        .agg(*[F.sum(name).alias(name) for name in ("texts", "overall", "toxic")])
        .filter(col("texts") > 1)
        .orderBy(desc("texts"), "bucket")
        .limit(config.most_terms)
        .toArrow()
    )
    scales = _compute_prior_scales(
        term_stats["toxic"].to_numpy(),
        term_stats["overall"].to_numpy(),
        num_toxic,
        num_examples,
        config.factors,
    )
    params = scales * np.random.default_rng(0).normal(0, 0.1, scales.shape).astype(
        np.float32
    )
    params[0] = 0
    bias = float(np.log((num_toxic + 1) / (num_examples - num_toxic + 1)))
    model = ToxicityModel(
        term_stats["bucket"].to_numpy(), FactorizationMachine(bias, params)
    )
    for seed in range(config.passes if term_stats.num_rows else 0):
        model = _train_epoch(model, scales, examples, num_examples, config, seed)
    return model


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency and the sums of its values over all texts and over toxic texts."""
    doc_freqs, total_sums, toxic_sums = np.zeros((3, NUM_BUCKETS), np.float32)
    for rows in (
        batch[block] for batch in batches for block in iter_block_slices(batch["text"])
    ):
        vectors = hash_vectorize(rows["text"])
        toxic_mask = np.repeat(rows["label"].to_numpy() == 1, vectors.sizes)
        np.add.at(doc_freqs, vectors.terms, np.float32(1))
        np.add.at(total_sums, vectors.terms, vectors.values)
        np.add.at(toxic_sums, vectors.terms[toxic_mask], vectors.values[toxic_mask])
    buckets = np.flatnonzero(doc_freqs > 0)
    yield pa.record_batch(
        {
            "bucket": buckets,
            "texts": doc_freqs[buckets],
            "overall": total_sums[buckets],
            "toxic": toxic_sums[buckets],
        }
    )


def _compute_prior_scales(
    toxic_sums: np.ndarray,
    total_sums: np.ndarray,
    num_toxic: int,
    num_examples: int,
    num_factors: int,
) -> np.ndarray:
    """Return the prior scale (expected magnitude) of each parameter.

    Few terms are predictive on their own, so a linear weight's scale grows with its term's absolute log odds
    ratio minus two standard errors. Factors always get a wide prior, since a term may matter only in interactions.
    """
    clean_sums = total_sums - toxic_sums
    contingency = (
        np.maximum(
            [
                toxic_sums,
                num_examples - num_toxic - clean_sums,
                clean_sums,
                num_toxic - toxic_sums,
            ],
            0,
        )
        + 0.5
    )
    log_odds = np.log(
        contingency[0] * contingency[1] / (contingency[2] * contingency[3])
    )
    evidence = np.maximum(
        np.abs(log_odds) - 2 * np.sqrt((1 / contingency).sum(axis=0)), 0
    )
    return np.array([0.01 + 5 * evidence] + [1 + evidence] * num_factors, np.float32)


def _train_epoch(
    model: ToxicityModel,
    scales: np.ndarray,
    examples: DataFrame,
    num_examples: int,
    config: TrainingConfig,
    seed: int,
) -> ToxicityModel:
    """Run one training pass. Each shard emits a row per term plus a final bias row, and Spark averages them."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((model, scales))
    param_columns = [f"parameter_{index}" for index in range(len(scales))]

    def fit_shard(rows: pa.Table) -> pa.Table:
        initial_model, scales = broadcast_state.value
        rows = rows.sort_by("digest")
        bucket_to_term = initial_model.term_numbers()
        texts = rows["text"].combine_chunks()
        labels = rows["label"].to_numpy()
        vectors = SparseVectors.joined(
            [
                hash_vectorize(texts[block]).renumbered(bucket_to_term)
                for block in iter_block_slices(texts)
            ]
        )
        machine = FactorizationMachine(
            initial_model.machine.bias, initial_model.machine.table.copy()
        )
        machine.fit(
            vectors, labels, scales, _PRIOR_WEIGHT / num_examples, config.epochs, seed
        )
        weighted_params = (
            np.column_stack([machine.table, np.full(len(scales), machine.bias)])
            * len(labels)
            / num_examples
        )
        return pa.table(
            [np.arange(weighted_params.shape[1]), *np.float32(weighted_params)],
            ["term", *param_columns],
        )

    shard_id = pmod(
        xxhash64("digest", lit(seed)), lit(num_examples // config.portion + 1)
    ).cast("int")
    # Shards are few and expensive. Hash partitioning or coalescing small partitions would queue several in one task.
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = examples.withColumn("portion", shard_id).repartitionById(
        num_partitions, "portion"
    )
    shard_params = sharded.groupBy("portion").applyInArrow(
        fit_shard,
        ", ".join(["term long", *(f"{name} float" for name in param_columns)]),
    )
    averaged_params = (
        shard_params.groupBy("term")
        .sum(*param_columns)
        .toArrow()
        .sort_by("term")
        .drop_columns("term")
    )
    broadcast_state.destroy()
    params = np.float32(averaged_params.columns)
    return ToxicityModel(
        model.buckets, FactorizationMachine(float(params[0, -1]), params[:, :-1].copy())
    )
