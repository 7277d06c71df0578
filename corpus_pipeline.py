"""Turn raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is written as
Parquet and read back as the next stage's ``docs``. Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.exact_dedup import drop_exact_duplicates
from fitloom.llm.jaccard_join import drop_near_duplicates
from fitloom.llm.mixing import materialize_mix
from fitloom.llm.queries import (
    build_standard_mix,
    pack_standard_sequences,
    fit_standard_toxicity_model,
)
from fitloom.session import create_spark_session
from fitloom.sources.tables import read_table, write_table
from fitloom.workspace import create_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop rows that score 0.5 or higher."""
    return fit_standard_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Rows with no words or no id are retained.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the standard mix. Repeated documents keep their id."""
    mixer, targets = build_standard_mix(docs)
    return materialize_mix(docs, mixer.select(targets))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 4,096-token sequences. Return one row per segment, with its token ids."""
    return pack_standard_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing to ``output_dir`` (a scratch directory by default)."""
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_dir or create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(create_spark_session(), arguments.data_dir, arguments.output_dir)
