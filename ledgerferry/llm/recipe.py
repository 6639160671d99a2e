"""Configuration shared by the corpus jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ledgerferry.llm.tokenization import Vocabulary
from ledgerferry.sources.folder import TableFolder

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def load_vocabulary() -> Vocabulary:
    """Load the word-level BPE vocabulary from `TOKENIZER_DIR`, with end-of-document token id 1."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True)


def is_held_out() -> Column:
    """Return whether the row's `doc_id` is in the 25% split held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)["labels"].filter(~is_held_out())
