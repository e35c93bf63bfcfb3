"""Queries that run each corpus operator with its defaults on a full table from an input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from doorstep.llm.embedding_dedup import find_embedding_duplicates
from doorstep.llm.exact_dedup import find_exact_duplicates, normalise_text
from doorstep.llm.jaccard import jaccard_join
from doorstep.llm.language_id import fit_language_model, identify_languages
from doorstep.llm.licenses import scan_licenses
from doorstep.llm.mixing import build_mix_schedule, compute_tempered_weights
from doorstep.llm.packing import split_into_pieces, pack_pieces
from doorstep.llm.sharding import SHARD_COLUMNS, write_shards
from doorstep.llm.steps import texts_by_id
from doorstep.llm.token_shards import read_documents, write_token_shards
from doorstep.llm.warc import read_warc, write_warc
from doorstep.sources import files
from doorstep.sources.workspace import resolve_output_dir


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language model training."""
    return expr("ifnull(crc32(string(doc_id)) % 5 = 0, true)")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy and the SHA-256 digest of its normalised text."""
    docs = read_corpus_table(spark, folder)
    digest = sha2(normalise_text(col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        texts_by_id(docs).select("doc_id", digest), "doc_id"
    )


def hash_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents as size-bounded shards and return each document's shard assignment."""
    stored_df = write_shards(
        read_corpus_table(spark, folder), resolve_output_dir(spark, output, "shards")
    )
    return stored_df.select("doc_id", "n_bytes", *SHARD_COLUMNS)


def trigram_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents linked by a word-trigram Jaccard similarity of 0.9 or more."""
    return jaccard_join(read_corpus_table(spark, folder), n_words=3, threshold=0.9)


def token_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write token IDs as wavelet matrices, then read them back and checksum each document."""
    output = resolve_output_dir(spark, output, "tokens")
    write_token_shards(read_corpus_table(spark, folder), output)
    return (
        read_documents(spark, output).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def warc_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as a WARC archive, then read it back and return each record's metadata."""
    output = resolve_output_dir(spark, output, "warc")
    write_warc(read_corpus_table(spark, folder, "pages"), output)
    return read_warc(spark, output).selectExpr(
        "page_id",
        "ifnull(length(payload), payload_bytes) AS payload_bytes",
        "ifnull(sha1(payload), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings linked by a cosine similarity of 0.95 or more."""
    return find_embedding_duplicates(read_corpus_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out split."""
    docs = read_corpus_table(spark, folder)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position, if selected, in a mix that downweights large sources."""
    docs = read_corpus_table(spark, folder)
    return build_mix_schedule(docs, compute_tempered_weights(docs))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses and its highest-scoring notice, if any."""
    best_finding_expr = (
        "array_max(transform(findings, f -> struct(f.bytes_saved, -f.start, f))).f"
    )
    return (
        scan_licenses(read_corpus_table(spark, folder))
        .select("doc_id", "findings", "licenses", expr(best_finding_expr).alias("best"))
        .selectExpr(
            "doc_id",
            "size(findings) > 0 AS has_license",
            "bigint(size(findings)) AS n_notices",
            "array_join(licenses, ' ') AS licenses",
            "best.license",
            "best.start",
            "best.stop",
            "best.passage",
            "best.bytes_saved",
            "array_join(best.missing_words, ' ') AS missing_words",
            "array_join(best.added_words, ' ') AS added_words",
        )
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document piece in the packed sequences."""
    return packing_layout(read_corpus_table(spark, folder))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Split and pack the documents, replacing each piece's token IDs with a CRC32 checksum."""
    return pack_pieces(
        split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
