"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and tokenise.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All but the last preserve their input columns, including extra
ones. Empty input produces empty output, and texts are never truncated.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from longshot.llm import bpe, decontamination, fertility, sanitisation, simhash
from longshot.llm.queries import BPE_RANKS, FERTILITY_VOCABULARIES, table
from longshot.llm.tasks import prefer_small_batches
from longshot.llm.vocabularies import vocabulary_file
from longshot.session import scratch_folder
from longshot.sources.files import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _make_stage(work: Stage) -> Stage:
    """Wrap a stage so that it configures the session, since any stage may be the first to run."""

    @wraps(work)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        prefer_small_batches(spark)
        return work(spark, docs, sf_dir)

    return wrapper


@_make_stage
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and blank texts.

    Each row is evaluated on its own text, even if its id is duplicated or null, so duplicate rows
    get the same result. Metric bounds are inclusive.
    """
    return fertility.drop_rejected(docs, *map(vocabulary_file, FERTILITY_VOCABULARIES))


@_make_stage
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping exactly one row per group: the one with the lowest id.

    Null ids sort last and ties go to the lowest text hash. Null and blank texts form one group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_make_stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an exact or fuzzy match of an item in the ``benchmark`` table.

    Null and blank texts are kept. Only the text is checked, so duplicate rows get the same result.
    A score equal to the threshold counts as contamination.
    """
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


@_make_stage
def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII from the texts that contain it and update their ``n_chars``.

    All rows are kept, including duplicates and rows with nulls. A term whose disclosure score
    equals the threshold is redacted.
    """
    return sanitisation.sanitise(docs)


@_make_stage
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise with BPE, returning ``doc_id``, ``n_tokens``, packed ``ids`` and decoded ``text``.

    All rows are kept, including duplicates. A null text has no ids and decodes to an empty string.
    When pairs have equal rank, the leftmost is merged first.
    """
    encoded = bpe.encode(docs, vocabulary_file(BPE_RANKS), decode_again=True)
    return encoded.withColumn("text", encoded["decoded"].cast("string")).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each output to the shared scratch folder.

    A stage's output is deleted once the next is written, so no unsanitised copy is left behind.
    """
    docs = table(spark, sf_dir, "documents")
    previous_stage_name = None
    output_dir = Folder(spark, scratch_folder(spark, "corpus"))
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(output_dir.child(name))
        if previous_stage_name:
            output_dir.remove(previous_stage_name)
        docs = spark.read.schema(stage_df.schema).parquet(output_dir.child(name))
        previous_stage_name = name
    return docs
