"""Queries that run each corpus operator with production settings on a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemill.llm.decontamination import find_contamination
from pledgemill.llm.html_extraction import extract_main_text
from pledgemill.llm.importance import fit_to_labels, resample
from pledgemill.llm.minmax_hashing import SimilaritySettings
from pledgemill.llm.near_duplicates import find_near_duplicates
from pledgemill.llm.packing import pack_documents
from pledgemill.llm.repetition import evaluate_repetition
from pledgemill.llm.sharding import shard_documents
from pledgemill.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from pledgemill.llm.token_counts import count_tokens
from pledgemill.llm.token_files import checksum_token_files, write_token_files
from pledgemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    PrefixRule,
    classify_urls,
    mine_url_rules,
    extract_path,
)
from pledgemill.sources.scratch import create_scratch_folder

SHARDS = 8
SITE_RULES = (
    PrefixRule(ALLOW, "com"),
    PrefixRule(BLOCK, "example.com", "/en/"),
    PrefixRule(ALLOW, "www.example.com", "/en/"),
    PrefixRule(BLOCK, "net", "/es/"),
    PrefixRule(BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens using unigram segmentation over a SentencePiece vocabulary."""
    token_counts = count_tokens(
        _read_documents(spark, sf_dir), resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return token_counts.select("doc_id", "n_tokens")


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality, and flag the sampled ones."""
    docs = _read_documents(spark, sf_dir)
    model, sample_fraction = fit_to_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return resample(docs, model, sample_fraction).drop("text")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as binary token files, then read them back and checksum each document."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, sf_dir), folder, resolve_tokenizer_path(BYTE_BPE_FILE)
    )
    return checksum_token_files(spark, folder)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size."""
    return shard_documents(
        _with_checksum(_read_documents(spark, sf_dir)), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each sequence in the corpus a training batch and a position within it."""
    return pack_documents(
        _read_documents(spark, sf_dir), resolve_tokenizer_path(BYTE_BPE_FILE)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page URL by the site rules, falling back to rules mined from labels."""
    urls = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url")
    mined_rules = mine_url_rules(
        label_urls(urls, read_corpus_table(spark, sf_dir, "labels"))
    )
    return classify_urls(urls, SITE_RULES, mined_rules).drop("url")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% word-bigram similarity."""
    groups = find_near_duplicates(
        _read_documents(spark, sf_dir), SimilaritySettings(shingle_words=2)
    )
    return groups.drop("n_rows")


def repetition_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and check them against the quality rules."""
    evaluated = evaluate_repetition(_read_documents(spark, sf_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    coverage_cols = [name for name in evaluated.columns if name.startswith("dup_")]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule", *coverage_cols
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join page URLs to document labels, setting `blocked` for low-quality or toxic documents.

    The join key is the document id at the end of the URL path, as in `/en/17.html`.
    """
    doc_id = F.regexp_extract(extract_path(F.col("url")), r"/([0-9]+)(?:\.\w+|/)?\z", 1)
    blocked = (F.col("quality") == 0) | (F.col("toxic") == 1)
    block_labels = labels.select("doc_id", blocked.alias("blocked"))
    return pages.select("url", doc_id.try_cast("bigint").alias("doc_id")).join(
        block_labels, "doc_id"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def _with_checksum(docs: DataFrame) -> DataFrame:
    """Add `text_crc32` before the shuffle, so the text itself does not need to be shuffled."""
    return docs.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
