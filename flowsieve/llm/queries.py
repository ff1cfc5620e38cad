"""Queries that run each operator on a full table in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    when,
)

from flowsieve.frames import create_local_dataframe
from flowsieve.llm.chunk_encoding import encode_documents
from flowsieve.llm.corpus import read_corpus_table
from flowsieve.llm.decontamination import mark_contaminated
from flowsieve.llm.exact_dedup import find_exact_duplicates
from flowsieve.llm.html_extraction import extract_main_text, train_node_model
from flowsieve.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from flowsieve.llm.licenses import scan_licenses
from flowsieve.llm.page_layouts import generate_layout_examples
from flowsieve.llm.pieces import PACKED_ID, tokenizer_file
from flowsieve.llm.simhash import find_near_duplicates
from flowsieve.llm.token_counts import count_tokens
from flowsieve.llm.token_store import read_token_store, write_token_store
from flowsieve.llm.url_filter import RULE_SCHEMA, apply_url_rules
from flowsieve.storage import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
END_OF_DOCUMENT = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TRAINING_LAYOUTS = 1000

BASE_PHRASES = ("mit license", "apache license", "general public license")
# Allow and block rules by domain and path prefix. These take precedence over the keyword rules.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Hostname keywords that indicate adult content, gambling, advertising or spam.
BLOCKED_HOST_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "poker", "slots"),
    *("ads", "adserver", "pills", "spam", "viagra"),
)


def is_held_out() -> Column:
    """Return a predicate for the language model's 25% holdout split. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_on_training_split(docs: DataFrame) -> LanguageModel:
    """Train the language model on all documents outside the holdout split."""
    return train_language_model(docs.filter(~is_held_out()))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document so the corpus can be filtered by license terms.

    The ``base`` columns cover exact matches of ``BASE_PHRASES``. ``labels`` also includes all other exact or fuzzy
    matches that are not nested in a longer one. ``score`` is the highest similarity, or 0 if nothing matches.
    """
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    outermost_matches = F.filter("matches", lambda match: ~match.is_nested)
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.word).alias("first_word"),
        array_max(base_matches.word).alias("last_word"),
        _join_distinct_labels(base_matches.label).alias("base_labels"),
        _join_distinct_labels(
            concat(base_matches.label, outermost_matches.label)
        ).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
        to_json("matches").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed the ``TOKEN_LIMIT`` context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matching item and its position."""
    return mark_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    store_path = output_dir or new_scratch_path(spark)
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_corpus_table(spark, data_dir), store_path, tokenizer_path, END_OF_DOCUMENT
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture. Use the held-out rows to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    return identify_languages(docs, train_on_training_split(docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join("mixture.lang", ",").alias("languages"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparing runs or encoders."""
    return encode_and_decode(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's packed ``token_ids``, token count, and SHA-256 digests of the ids and decoded text."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    return encode_documents(docs, tokenizer_path, decode=True).select(
        "doc_id",
        _n_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "reused_bytes",
        col("ids").alias("token_ids"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its best-matching site ``rule``, then by keyword ``pattern``, defaulting to allow."""
    rules = [(*rule, 1) for rule in SITE_RULES] + [
        ("block", f"*^{word}^*", "", 0) for word in BLOCKED_HOST_WORDS
    ]
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
    ).select(
        "page_id",
        "host",
        "path",
        when(col("priority") == 1, col("rule")).alias("rule"),
        "verdict",
        when(col("priority") == 0, col("rule")).alias("pattern"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a tree model trained on ``TRAINING_LAYOUTS`` synthetic pages."""
    model = train_node_model(generate_layout_examples(spark, TRAINING_LAYOUTS))
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"), model)
    return texts.withColumn("n_chars", length("text").cast("long"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_key", "repeats_kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the canonical document of its near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters.withColumn("fingerprint", fingerprint_hex).drop(
        "text_key", "repeats_kept"
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _n_tokens() -> Column:
    return (octet_length("ids") / PACKED_ID.itemsize).cast("long").alias("n_tokens")
