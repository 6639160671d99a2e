"""Corpus jobs over a data folder with `documents`, `labels`, `benchmark` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from ledgerferry.llm import (
    boilerplate,
    decontamination,
    digests,
    main_text,
    mixing,
    pseudonyms,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from ledgerferry.llm.recipe import (
    N_SHARDS,
    SHARD_DIMENSIONS,
    SOURCE_WEIGHTS,
    is_held_out,
    load_vocabulary,
    load_training_labels,
)
from ledgerferry.sources.folder import TableFolder
from ledgerferry.sources.scratch import resolve_target_path

PSEUDONYM_SECRET_CONF_KEY = "spark.ledgerferry.pseudonyms.secret"


def encode_token_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each one's location, length and checksum."""
    output_dir = resolve_target_path(spark, target)
    docs = _read_documents(spark, data_dir)
    return token_files.write_token_files(
        docs, output_dir, load_vocabulary()
    ).checksums()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    tables = TableFolder(spark, data_dir)
    return decontamination.find_contamination(
        tables["documents"], tables["benchmark"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "passages",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms.

    The key is read from `spark.ledgerferry.pseudonyms.secret`. If unset, it is derived from the
    original texts, so pseudonyms are only consistent across runs over the same corpus.
    """
    docs = _read_documents(spark, data_dir)
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF_KEY, None)
    key = secret.encode() if secret else pseudonyms.derive_key_from_corpus(docs)
    result_df = pseudonyms.pseudonymize(docs, key)
    return result_df.select(
        "doc_id", "text", _array_size("findings").alias("n_replaced"), "findings"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = main_text.extract_main_text(TableFolder(spark, data_dir)["pages"])
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies of each document are needed to match the source weights."""
    docs = _read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id among its near duplicates."""
    groups = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = boilerplate.remove_boilerplate_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def document_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to shards by source, language and length, and return their locations."""
    docs = _read_documents(spark, data_dir)
    output_dir = resolve_target_path(spark, target)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.write_shards(
        docs, output_dir, SHARD_DIMENSIONS, N_SHARDS
    ).rows.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity digest for every document."""
    return digests.fingerprint_documents(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)["documents"]


def _array_size(col_name: str) -> Column:
    return size(col_name).cast("bigint")
