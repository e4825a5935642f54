"""Summary reports that run the corpus operators over the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.llm.abuse import learn_abusive_words
from domewatch.llm.decontamination import flag_contaminated, items_from_texts
from domewatch.llm.licences import scan_licences
from domewatch.llm.main_text import extract_main_text
from domewatch.llm.minhash import near_duplicate_groups
from domewatch.llm.packing import pack_documents, explode_packed_pieces
from domewatch.llm.quality import classify_quality, fit_quality_model
from domewatch.llm.substrings import remove_repeated_passages
from domewatch.llm.tables import read_corpus_table

TOKENIZER_NAME = "byte_bpe_50k.json"


def default_tokenizer_file() -> str:
    """Return the byte-level tokenizer's path, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence family mentions, all matched labels and top match score."""

    def concat_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter("licences", lambda match: match["is_name"])
    return scan_licences(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["word"]).alias("first_word"),
        F.array_max(name_matches["word"]).alias("last_word"),
        concat_labels(name_matches).alias("base_labels"),
        concat_labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the container it was extracted from."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", n_chars, "container_path", "by_consensus"
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's packed position and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return explode_packed_pieces(pack_documents(docs, default_tokenizer_file())).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the corpus and report each document's keep flag, score and toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    abusive_words = learn_abusive_words(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    classified = classify_quality(
        docs, fit_quality_model(docs), abusive_words=abusive_words
    )
    return classified.select("doc_id", "keep", "quality_score", "toxic")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and top match scores."""
    benchmark_items = items_from_texts(read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"), benchmark_items
    ).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_max("leaks.score").alias("bm25_score"),
        F.array_max("leaks.question_overlap").alias("question_overlap"),
        F.array_max("leaks.answer_overlap").alias("answer_overlap"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
