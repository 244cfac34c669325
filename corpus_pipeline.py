"""Pipeline that turns raw documents into packed training sequences. Part of ``tallygrid.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm import queries
from tallygrid.llm.minhash.dedup import drop_near_duplicates
from tallygrid.llm.minhash.sketches import Similarity
from tallygrid.llm.quality.rules import keep_good_documents
from tallygrid.plans.scratch import create_scratch_folder, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or likely to be low quality."""
    return keep_good_documents(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return queries.toxicity_model(spark, sf_dir).keep_clean(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    # The earlier stages have grown the executors' heaps, which leaves less memory for a word cache.
    return queries.packed_digests(docs, remembered_words=340_000)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
