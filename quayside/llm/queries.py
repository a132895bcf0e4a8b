"""Jobs that run each corpus operator over a full table, given a SparkSession and a data directory.

The results are reports: large outputs such as texts, spans and token ids are summarised as counts and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from quayside.llm.decontamination import compute_contamination
from quayside.llm.language import identify_languages, fit_language_profiles
from quayside.llm.neighbours import GraphIndex
from quayside.llm.packing import pack_documents
from quayside.llm.page_archive import archive_pages, read_archived_pages
from quayside.llm.secret_scan import BASE_KINDS, find_secrets
from quayside.llm.sharding import ShardTree, assign_shards
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.suffix_dedup import remove_duplicate_substrings
from quayside.llm.tokens import Vocabulary
from quayside.llm.toxicity import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    score_toxicity,
)
from quayside.sources.files import Folder, literal_glob
from quayside.sources.scratch import materialise, output_folder
from quayside.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SMALL_TABLE_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(literal_glob(table_path(data_dir, table)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    Text processing is expensive, so a small table with fewer files than cores is repartitioned to use every core.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(docs.inputFiles()) < cores
        and Folder(spark, table_path(data_dir, "documents")).size() < SMALL_TABLE_BYTES
    )
    return docs.repartition(cores) if needs_repartition else docs


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and flag 5% or more as contaminated."""
    contamination = compute_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using profiles fitted on a 75% training split."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Index all embeddings, and find the ``k`` nearest neighbours for each id divisible by ``query_stride``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).nearest(
        vectors.filter(col("vec_id") % query_stride == 0), k
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents by id to 16 shards: two regions, each with two racks of four shards.

    ``grown_shard`` is the assignment after adding a 17th shard in a third region. Rows move only to that shard.
    """
    content = coalesce("text", lit("")).cast("binary")
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialise(doc_stats), ShardTree.regular(16), ties=["text_crc32", "size"]
    )
    grown_shard = ShardTree.regular(17).shard_of(col("doc_id")).alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 4.
    """
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, and report what is removed and kept per document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return one row per document chunk."""
    return build_packing_report(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return the chunks with a checksum of their token ids.

    The word tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return pack_documents(
        docs, Vocabulary.from_file(path, END_OF_DOCUMENT, by_word=True)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as ``kind:start:end``, with counts and a digest of the base findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_findings(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def page_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages to a new folder, with revisit records for duplicate payloads, and read them back."""
    folder = output_folder(spark, out_dir)
    archive_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    return read_archived_pages(spark, folder)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
