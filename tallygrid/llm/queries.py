"""Predefined queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.embeddings.dedup import find_near_duplicate_vectors
from tallygrid.llm.katz.model import score_documents
from tallygrid.llm.merge_dropout import decode_pieces, encode_pieces
from tallygrid.llm.minhash.dedup import find_near_duplicates
from tallygrid.llm.minhash.sketches import Similarity
from tallygrid.llm.packing.sequences import tokenize_into_pieces, assign_to_sequences
from tallygrid.llm.quality.rules import score_quality
from tallygrid.llm.token_files import read_token_files, write_token_files
from tallygrid.llm.tokenizing import WORD_CACHE_SIZE, resolve_tokenizer_path
from tallygrid.llm.toxicity.model import ToxicityModel
from tallygrid.llm.webtext.extraction import extract_main_text
from tallygrid.plans.scratch import create_scratch_folder
from tallygrid.sources.tables import get_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out(folds: int, holdout_fold: int = 2) -> Column:
    """Return whether a row is in the holdout fold, by the CRC-32 of ``doc_id`` cast to string."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(holdout_fold)


def dropout_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with 10% BPE dropout and report whether it round-trips."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(
        read_table(spark, sf_dir, "documents"), model_path, dropout=0.1
    )
    return decode_pieces(encoded, model_path).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        (F.col("decoded") == F.col("text")).alias("round_trip"),
    )


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return a checksum per document."""
    path = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(docs, path, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    reloaded = read_token_files(spark, path)
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, Similarity(shingle_words=4, threshold=0.8))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return document log10 probabilities from a Katz trigram model fit on 6/7 of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    scores = score_documents(docs, ~is_held_out(folds=7), order=3)
    held_out = (~F.col("is_training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity model on a 75% training split of the labels."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(folds=4))
    return ToxicityModel.fit(read_table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and highest-weighted clause."""
    scores = toxicity_model(spark, sf_dir).score(read_table(spark, sf_dir, "documents"))
    held_out = is_held_out(folds=4).alias("held_out")
    return scores.select(
        "doc_id", held_out, "score", "predicted", "n_clauses", "worst_clause"
    )


def packed_digests(
    docs: DataFrame, remembered_words: int = WORD_CACHE_SIZE
) -> DataFrame:
    """Pack documents and return each piece's position, with a checksum instead of its token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_path,
        end_id=0,
        capacity=SEQUENCE_TOKENS,
        remembered_words=remembered_words,
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return assign_to_sequences(digests, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position."""
    return packed_digests(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter result and quality probability."""
    return score_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's degree and connected component at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )
