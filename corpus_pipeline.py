"""Corpus pipeline: filter, deduplicate, decontaminate, mix and encode documents into token files.

Each stage takes the Spark session, the previous stage's output, and the data directory, which
also contains the `labels` and `benchmark` tables. All stages but the last return documents with
any extra columns preserved. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerferry.llm import (
    decontamination,
    mixing,
    recipe,
    simhash,
    token_files,
    toxicity,
)
from ledgerferry.runtime import build_session
from ledgerferry.sources.folder import TableFolder
from ledgerferry.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    resolve_target_path,
)

TOKEN_OUTPUT_DIR_CONF_KEY = "spark.ledgerferry.corpus.output"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled examples.

    Classification uses only the text. Null or empty text scores the same as text with no toxic terms.
    """
    model = toxicity.fit_toxicity(docs, recipe.load_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of SimHash near-duplicates.

    Exact duplicates share a cluster, as do all texts with no words, including nulls.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, TableFolder(spark, sf_dir)["benchmark"]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled copies keep their id.

    Null is treated as its own source. A text with no words appears once per full pass over its source.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and read back each document's position, length and checksum.

    Output goes to a new directory at `spark.ledgerferry.corpus.output`, or a scratch directory if unset.
    """
    output_dir = resolve_target_path(
        spark, spark.conf.get(TOKEN_OUTPUT_DIR_CONF_KEY, None)
    )
    return token_files.write_token_files(
        docs, output_dir, recipe.load_vocabulary()
    ).checksums()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = TableFolder(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark"
    )
    parser.add_argument("token_dir", help="the folder to create for the token files")
    folders = parser.parse_args()
    session = build_session({TOKEN_OUTPUT_DIR_CONF_KEY: folders.token_dir})
    run(session, folders.data_dir).selectExpr(
        "count(*) documents", "sum(n_tokens) tokens"
    ).show()
