"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared checkpoint
folder and read back, so losing an executor never recomputes a completed stage. All stages except the last preserve
their input columns; extra columns pass through regardless of their names.

In every stage, null text is treated as empty, text is never truncated, and empty input produces empty output.
Ties between documents are broken by the smallest ``doc_id``, nulls last. For duplicate rows, the two document-level
deduplication stages keep one; the other stages process each row identically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bordereau.llm.corpus import read_documents
from bordereau.llm.exact_dedup import drop_exact_duplicates
from bordereau.llm.packing import assemble_sequences
from bordereau.llm.queries import build_packing_report, toxicity_model
from bordereau.llm.simhash import drop_near_duplicates
from bordereau.llm.substring_dedup import drop_repeated_passages
from bordereau.llm.toxicity import THRESHOLD
from bordereau.sources.scratch import shuffle_cleanup, session_folder
from bordereau.sources.store import get_output_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return docs.where(toxicity_model(spark, sf_dir).score("text") < THRESHOLD)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of three-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words. No documents are dropped.

    An integral ``n_chars`` column is recomputed from the cleaned text, and is null if the length overflows its type.
    """
    cleaned_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns or not isinstance(
        docs.schema["n_chars"].dataType, IntegralType
    ):
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").try_cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of every document, with their token ids and positions in 2,048-token sequences."""
    return build_packing_report(docs, with_ids=True)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``sf_dir``.

    If ``target`` is set, each stage's output is saved there by name, and a rerun resumes after the last completed stage.
    """
    target = target or str(session_folder(spark, "pipeline"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_table = get_output_table(spark, target, name)
        if not output_table.exists():
            stage_df = stage(spark, docs, sf_dir)
            with shuffle_cleanup(spark):
                output_table.replace(stage_df)
        docs = output_table.read()
    return docs


def training_sequences(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Run the pipeline and return one row of padded token ids per packed sequence."""
    return assemble_sequences(run(spark, sf_dir, target))
