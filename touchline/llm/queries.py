"""Predefined corpus queries with the signature ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    transform,
)

from touchline.llm.decontamination import flag_contaminated
from touchline.llm.language_id import fit_language_models, identify_languages
from touchline.llm.likelihood import WordModel, score_texts
from touchline.llm.main_text import extract_main_text, fit_token_weights
from touchline.llm.mixing import mix_sources
from touchline.llm.near_duplicates import cluster_duplicates
from touchline.llm.neighbours import build_index, find_nearest_neighbours
from touchline.llm.page_examples import generate_labelled_pages
from touchline.llm.pii import find_personal_data, fit_detector
from touchline.llm.pii_candidates import HIGH_CONFIDENCE_GENERATORS
from touchline.llm.pii_examples import generate_labelled_sentences
from touchline.llm.ppm import ByteModel
from touchline.llm.quality import fit_quality_model, score_quality
from touchline.llm.segmentation import read_vocabulary
from touchline.queries.inputs import load_table

GOOD_QUALITY_THRESHOLD = 0.3


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold. A null id gives a null flag, which also excludes the row from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates (five-word shingles, similarity >= 0.8)."""
    return cluster_duplicates(load_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, find ten approximate nearest neighbours among all the others."""
    embeddings_df = load_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 100 = 0")
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a SHA-256 digest of each document's high-confidence PII spans, plus all spans to redact."""
    pii_df = find_personal_data(
        load_table(spark, data_dir, "documents"),
        fit_detector(generate_labelled_sentences(spark)),
    )
    counts = [
        expr(
            f"bigint(size(filter(spans, span -> span.certain AND span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind, *_ in HIGH_CONFIDENCE_GENERATORS
    ]
    digest = sha2(_format_spans(F.filter("spans", lambda span: span.certain)), 256)
    return pii_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under byte and word-frequency models trained on 6/7 of the corpus."""
    docs_df = load_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    baseline = WordModel.fit(docs_df.filter(~held_out))
    scores_df = score_texts(docs_df, ByteModel.fit(docs_df.filter(~held_out)), baseline)
    train_tokens = lit(baseline.tokens).cast("bigint").alias("train_tokens")
    counts = ("n_tokens", "n_known", train_tokens)
    return scores_df.select(
        "doc_id", held_out, *counts, "base_score", "score", "bits_per_byte"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate."""
    extracted_df = extract_main_text(
        load_table(spark, data_dir, "pages"),
        fit_token_weights(generate_labelled_pages(spark)),
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to at most 20% of the item's words."""
    flagged_df = flag_contaminated(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select("doc_id", "contaminated", "leaked_items", "edit_distance")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, using a model trained on 80% of the labels."""
    docs_df = load_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = fit_quality_model(
        docs_df, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores_df = score_quality(docs_df, model).select(
        "doc_id", held_out, col("quality_score").alias("score")
    )
    return scores_df.withColumn(
        "predicted", (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(load_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and its probability, using models trained on 75% of the corpus."""
    docs_df = load_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions_df = identify_languages(
        docs_df, fit_language_models(docs_df.filter(~held_out), read_vocabulary())
    )
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", col("lang_score").alias("score")
    )
