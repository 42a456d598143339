"""Run the operators with production settings on a data directory of ``documents``, ``labels`` and ``embeddings``."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.class_model import fit_class_model, score_texts
from pitlake.llm.exact_search import (
    build_approximation_file,
    exact_top_k,
    filter_valid_vectors,
)
from pitlake.llm.line_chunks import remove_repeated_line_chunks
from pitlake.llm.mixing import mix_sources, tempered_weights
from pitlake.llm.quality import fit_quality_model, score_quality
from pitlake.llm.secret_scan import RULES, scan_secrets
from pitlake.llm.sentence_pieces import encode_pieces, load_piece_model
from pitlake.llm.simhash import simhash_components
from pitlake.llm.spot_signatures import spot_duplicate_classes
from pitlake.llm.substrings import remove_repeated_substrings
from pitlake.sources.parquet import ParquetTable

# Square-root weights upsample small sources and downsample a dominant one without relying on source names.
SOURCE_WEIGHTS = tempered_weights(0.5)
MIN_QUALITY_SCORE = 0.3
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
MIN_REPEAT_BYTES = 50

HIGHEST_INNER_PRODUCTS_SQL = (
    Path(__file__).parent / "sql" / "highest_inner_products.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ParquetTable(spark, data_dir, name).read()


def held_out(num_folds: int) -> Column:
    """Flag rows whose id hashes to the held-out fold, one of ``num_folds``. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(False),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, with each source's share proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every hundredth vector, using fixed-point arithmetic."""
    vectors_df = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    quantized_df = vectors_df.withColumn(
        "embedding",
        F.transform("embedding", lambda component: F.floor(component * 1024)),
    )
    return exact_top_k(
        quantized_df.where(F.col("vec_id") % 100 == 0),
        build_approximation_file(quantized_df),
        k=10,
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, and the spans of all secrets, encoded or not."""

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(
                F.filter(plaintext_findings, lambda finding: finding["kind"] == kind)
            )
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter(
        "secrets", lambda finding: F.size(finding["layers"]) == 0
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in RULES),
        F.sha2(format_findings(plaintext_findings), 256).alias("base_sha256"),
        format_findings(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(plaintext_findings))
        .cast("bigint")
        .alias("n_encoded"),
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a spot signature similarity threshold of 0.8."""
    return spot_duplicate_classes(read_table(spark, data_dir, "documents"))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Remove duplicate line chunks and recompute ``n_chars`` for the modified documents."""
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return remove_repeated_line_chunks(docs).withColumn("n_chars", n_chars)


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing runs of lines that occur earlier in the corpus."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with a classifier trained without the labels of the held-out fold."""
    return score_quality(
        docs, fit_quality_model(docs, labels.where(~held_out(QUALITY_FOLDS)))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY_SCORE``."""
    scored_df = with_quality_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return removal counts and a digest per document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class trigram model trained on 90% of the corpus, and with a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"), "text"
    )
    model = fit_class_model(docs.where("NOT held_out"))
    train_tokens = (
        F.lit(int(model.class_tokens.sum())).cast("bigint").alias("train_tokens")
    )
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the first document in its near-duplicate cluster."""
    components_df = simhash_components(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def with_verified_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. ``round_trip`` flags whether the ids decode to the text."""
    encoded_df = encode_pieces(docs, load_piece_model(model_path))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids with a round-trip decoding check."""
    return with_verified_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model_path
    )
