"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages
except the last return input rows with every column unchanged, regardless of column name. Texts are
never truncated, and an empty input produces an empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lotline.llm.frames import read_corpus_table
from lotline.llm.language import filter_languages, train_language_model
from lotline.llm.mixing import mix_sources
from lotline.llm.near_duplicates import drop_near_duplicates
from lotline.llm.packing import pack_documents
from lotline.llm.quality import filter_quality
from lotline.llm.queries import TRAINING_MIX
from lotline.runtime import get_session, scratch_folder


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Filter out texts that are null, short, repetitive, or outliers for their language and source.

    Rows are not dropped for a null id, language or source. Duplicate rows are all kept or all dropped.
    """
    return filter_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or are not mostly in a language learned from ``docs``.

    Filtering does not depend on a row's own label, which may be null or wrong. If no rows are labeled,
    all texts containing a letter are kept. Duplicate rows are all kept or all dropped.
    """
    return filter_languages(docs, train_language_model(docs))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the lowest id in each cluster.

    Rows with null or blank text or a null id are all kept. At most one row is kept per id.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, so each source reaches its target share of words.

    A null source counts as its own source. Texts with no words are dropped. Duplicate rows are sampled
    the same number of times.
    """
    return mix_sources(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of at most 2048 tokens and return the chunks with their ids.

    Every row is packed, even with a null id; ``copy`` distinguishes duplicates. Null text is treated as empty.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``input_dir`` and return the final stage's output.

    Each stage is checkpointed as Parquet to ``<output_dir>/<stage>``, so executor loss never recomputes a
    completed stage. ``output_dir`` must not contain a previous run; it defaults to a new shared directory.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, input_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a table of documents."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables, arguments.output)
