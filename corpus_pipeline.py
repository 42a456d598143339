"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result is checkpointed as
Parquet in the cluster's shared directory, so no stage is recomputed when an executor is lost. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm import queries
from pitlake.llm.frames import apply_preserving_columns, settle
from pitlake.llm.mixing import mix_sources
from pitlake.llm.simhash import drop_near_duplicates
from pitlake.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the subset labelled in the ``labels`` table.

    Null and empty texts are scored like any other. If no document is labelled, all documents are kept.
    """

    def filter_by_quality(df: DataFrame) -> DataFrame:
        scored_df = queries.with_quality_scores(
            df, queries.read_table(spark, sf_dir, "labels")
        )
        return scored_df.where(F.col("score") >= queries.MIN_QUALITY_SCORE)

    return apply_preserving_columns(docs, ["score"], filter_by_quality)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, update ``n_chars``, and drop documents that become empty as a result.

    Texts that were already null or empty are kept, as are rows with the same id and text as another row.
    """
    should_keep = (F.col("lines_removed") == 0) | (F.col("text") != "")
    return apply_preserving_columns(
        docs,
        ["lines_removed"],
        lambda df: queries.deduplicate_lines(df).where(should_keep),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle. Copies keep their original id."""
    return apply_preserving_columns(
        docs,
        ["copy_index", "shuffle_key"],
        lambda df: mix_sources(df, queries.SOURCE_WEIGHTS),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, verified by decoding them. Null and empty texts get no ids."""
    return queries.with_verified_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled, tokenized training mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
