"""Build a packing plan for training sequences from raw documents in five stages.

Run it as ``python corpus_pipeline.py <data_dir> <output>``, or through ``spark-submit``.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing the labels
and the benchmark. Every stage but the last is a filter that preserves the schema and row values.
The first stage drops null, empty and blank texts, and the second drops duplicate rows. Null ids and
very long texts get no special treatment, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from topicmill.llm.cleaning.decontamination import drop_contaminated
from topicmill.llm.corpus import Corpus
from topicmill.llm.dedup.exact import drop_exact_duplicates
from topicmill.llm.dedup.near import drop_near_duplicates
from topicmill.llm.queries import build_packing_plan, train_quality_model
from topicmill.session import build_session
from topicmill.sources.scratch import (
    scratch_path,
    temporary_results,
    write_and_read_back,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return train_quality_model(Corpus(spark, sf_dir)).keep_good(docs)


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_per_near_copy_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and its position in that sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_per_text),
    ("near_dedup", keep_one_per_near_copy_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch storage.

    A stage's intermediate results, such as sketches, are deleted once its output is written.
    """
    scratch_dir = scratch_path(spark, "corpus")
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        with temporary_results(spark):
            docs = write_and_read_back(
                stage(spark, docs, sf_dir), f"{scratch_dir}/{name}"
            )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the packing plan")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
