"""Build a shuffled training mix from raw documents using five ``touchline.llm`` stages.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from touchline.frames.checkpoints import stored
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.language_id import fit_language_models, filter_identified_languages
from touchline.llm.mixing import mix_sources
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.pii import fit_detector, redact_personal_data
from touchline.llm.pii_examples import generate_labelled_sentences
from touchline.llm.segmentation import read_vocabulary
from touchline.queries.inputs import load_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on the labelled documents and drop texts that clearly match none of them.

    Null texts and texts without letters are dropped. Null labels are allowed, but if all are null the result is empty.
    """
    return filter_identified_languages(
        docs, fit_language_models(docs, read_vocabulary())
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    redacted_df = redact_personal_data(
        docs, fit_detector(generate_labelled_sentences(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("pii_redaction", redact_documents),
    ("source_mixing", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the checkpoint directory as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
