"""Queries that run each corpus operator on a full input table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm import (
    bpe,
    credentials,
    decontamination,
    fertility,
    language,
    sanitisation,
    sharding,
    simhash,
    url_filter,
)
from longshot.llm.identifiers import IDENTIFIER_KINDS
from longshot.llm.token_shards import TokenCorpus
from longshot.llm.vocabularies import vocabulary_file
from longshot.session import scratch_folder

BPE_RANKS = "byte_bpe_50k.tiktoken"
BPE_TOKENIZER = "byte_bpe_50k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
END_ID = 2
N_SHARDS = 40
SITE_RULES = (
    url_filter.site_rule("org", "/", url_filter.ALLOW),
    url_filter.site_rule("example.org", "/es/", url_filter.BLOCK),
    url_filter.site_rule("example.org", "/en/1", url_filter.BLOCK),
    url_filter.site_rule("com", "/fr/", url_filter.ALLOW),
    url_filter.site_rule("com", "/de/", url_filter.BLOCK),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, token metrics and quality filter result."""
    vocabulary_paths = map(vocabulary_file, FERTILITY_VOCABULARIES)
    return fertility.evaluate_quality(
        table(spark, data_dir, "documents"), *vocabulary_paths
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "script",
        *fertility.MEASURES,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language.identify_language(
        docs, language.train(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    return bpe.encode(docs, vocabulary_file(BPE_RANKS), decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and locate the closest match in each."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark).drop("digest")


def _span_digests(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return span counts per base kind, a checksum of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all spans that sanitisation redacts."""
    return _span_digests(
        sanitisation.find_personal_data(table(spark, data_dir, "documents")),
        IDENTIFIER_KINDS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per strong rule and all of its credential spans."""
    detections = credentials.find_secrets(table(spark, data_dir, "documents"))
    return _span_digests(detections, [rule.name for rule in credentials.STRONG_RULES])


def histogram_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in size-balanced shards, keeping identical texts adjacent."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(
        docs, N_SHARDS, [F.xxhash64("text"), "doc_id"]
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the site ``rule`` or ``pattern`` that set it."""
    pattern_rules = map(url_filter.pattern_rule, url_filter.UNWANTED_PATTERNS)
    rules = url_filter.rule_table(spark, [*SITE_RULES, *pattern_rules])
    is_site_rule = F.col("priority") > 0
    return url_filter.classify_urls(table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset and checksum."""
    corpus = TokenCorpus(spark, scratch_folder(spark, "tokens"))
    corpus.write(
        table(spark, data_dir, "documents"), vocabulary_file(BPE_TOKENIZER), END_ID
    )
    stored_docs = corpus.documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
