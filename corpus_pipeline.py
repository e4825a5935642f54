"""Pipeline from raw documents to packed training sequences. Part of ``domewatch.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last returns the retained documents with exactly the input columns, regardless of
their names. Empty input produces empty output. See each operator for how it handles nulls and
duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.llm.abuse import learn_abusive_words
from domewatch.llm.decontamination import flag_contaminated, items_from_texts
from domewatch.llm.frames import apply_preserving_columns
from domewatch.llm.minhash import drop_near_duplicates
from domewatch.llm.packing import pack_documents
from domewatch.llm.quality import classify_quality, fit_quality_model
from domewatch.llm.queries import default_tokenizer_file
from domewatch.llm.substrings import remove_repeated_passages
from domewatch.llm.tables import read_corpus_table
from domewatch.workspace import truncate_lineage, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier: low-quality, abusive, null or wordless."""
    model = fit_quality_model(docs)
    abusive_words = learn_abusive_words(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return apply_preserving_columns(
        docs,
        lambda df: classify_quality(df, model, abusive_words=abusive_words).filter(
            "keep"
        ),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed where the text changes.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduplicated = remove_repeated_passages(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
        if "n_chars" not in df.columns:
            return deduplicated
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return deduplicated.withColumn("n_chars", n_chars)

    return apply_preserving_columns(docs, deduplicate_passages)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = items_from_texts(read_corpus_table(spark, sf_dir, "benchmark"))
    return apply_preserving_columns(
        docs, lambda df: flag_contaminated(df, items).filter("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and return one row per training sequence."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialise:
        for _, stage in cleaning_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return truncate_lineage(final_stage(spark, docs, sf_dir))
