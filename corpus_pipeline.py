"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the
last preserve the input columns. See the operator modules in ``quayside.llm`` for how nulls, ties and
duplicate rows are handled. Extra columns of any name pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.language import filter_by_language, fit_language_profiles
from quayside.llm.queries import read_corpus_table, build_packing_report, read_documents
from quayside.llm.secret_scan import redact_secrets
from quayside.llm.simhash import drop_near_duplicates
from quayside.session import build_session
from quayside.sources.scratch import materialise, scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles from the ``lang`` labels and drop documents with no letters or no matching profile.

    Null and empty texts are dropped. Unlabelled rows are scored like any other. If no row has a label,
    there are no profiles and only documents without letters are dropped.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping one row per group: the lowest id, nulls last."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in ``benchmark`` passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row (null text as empty) and return the segments of 2048-token sequences with their ids."""
    return build_packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.

    Each stage's output is materialised as Parquet in the shared directory. Only the final output is retained.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(arguments.out)
