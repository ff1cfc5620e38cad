"""Pipeline from raw documents to token ids: language filtering, deduplication, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.llm import queries
from flowsieve.llm.corpus import read_corpus_table
from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.exact_dedup import drop_exact_duplicates
from flowsieve.llm.language_id import filter_by_language
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.storage import new_scratch_path, scratch_scope, write_and_read


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages or contain no letters."""
    return filter_by_language(docs, queries.train_on_training_split(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    return _materialize_stages(len(STAGES), spark, sf_dir)


def _materialize_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``num_stages`` stages, write the result to shared storage as Parquet, then delete intermediates."""
    if not num_stages:
        return read_corpus_table(spark, sf_dir)
    name, stage = STAGES[num_stages - 1]
    path = f"{new_scratch_path(spark)}/{name}"
    with scratch_scope(spark):
        return write_and_read(
            stage(spark, _materialize_stages(num_stages - 1, spark, sf_dir), sf_dir),
            path,
        )
