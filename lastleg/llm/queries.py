"""Queries that run each operator with its production settings on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.llm.bottom_k import SketchConfig
from lastleg.llm.decontamination import find_contamination
from lastleg.llm.exact_dedup import find_exact_duplicates
from lastleg.llm.jaccard_join import jaccard_join
from lastleg.llm.language_id import identify_languages, train_language_model
from lastleg.llm.licences import scan_licences, train_licence_model
from lastleg.llm.minhash import minhash_groups
from lastleg.llm.packing import pack_documents
from lastleg.llm.piece_lattice import PieceTrie
from lastleg.llm.token_files import read_token_files, write_token_files
from lastleg.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TokenizationConfig,
    resolve_vocabulary_file,
)
from lastleg.llm.whitening import QuantizationGrid, fit_whitening, whiten
from lastleg.sources.scratch import create_workspace
from lastleg.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_language_vocabulary(tokenizer_dir: str | None = None) -> PieceTrie:
    """Load the multilingual vocabulary used for language identification."""
    return PieceTrie.from_rank_file(
        resolve_vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def load_packing_tokenization(tokenizer_dir: str | None = None) -> TokenizationConfig:
    """Load the tokenization config used for sequence packing."""
    return TokenizationConfig.from_file(
        resolve_vocabulary_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        load_packing_tokenization(tokenizer_dir),
    )

    def with_checksum(piece: Column) -> Column:
        byte_offset, n_bytes = (
            (piece[name] * TOKEN_ID_DTYPE.itemsize).cast("int")
            for name in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", F.crc32(F.substring("ids", byte_offset + 1, n_bytes))
        )

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(
        docs.where(~is_held_out), load_language_vocabulary(tokenizer_dir)
    )
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_file_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = create_workspace(spark, "tokens").path
    tokenization = TokenizationConfig.from_file(
        resolve_vocabulary_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), tokenization, output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and candidate licence paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, train_licence_model(docs)).select(
        "doc_id", "licences", "findings"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication: the newest one, with the largest id."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark window, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the top 16 components, with fit statistics."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(
        embeddings, n_components=16, grid=QuantizationGrid(scale=64, offset=1_000_000)
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>").alias("explained")
    exploded_components = F.posexplode(F.arrays_zip("whitened", explained)).alias(
        "at", "figures"
    )
    return (
        whiten(embeddings, model)
        .select("vec_id", "deviation", exploded_components)
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            "figures.*",
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% word-bigram similarity, and whether it is retained."""
    return minhash_groups(
        read_table(spark, data_dir, "documents"), SketchConfig(shingle_words=2)
    )
