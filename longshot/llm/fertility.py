"""Text quality filtering based on word counts, repetition and tokeniser fertility.

Low-quality text tends to have unusually short tokens, a high byte-fallback rate or low token
entropy. Typical values depend on the language and script, so thresholds are set per (language,
script) pair, relative to its exact medians over all distinct texts. Texts are read once and never
shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.llm.arrays import Ragged, numbered, lengths_to_offsets, concat_ranges
from longshot.llm.documents import select_keyed_text, exclude_documents
from longshot.llm.tasks import WorkerCache, map_blocks
from longshot.llm.texts import character_classes, code_points, is_space, runs
from longshot.llm.vocabularies import (
    SPLIT_PATTERN,
    WordCache,
    parse_ranks,
    read_vocabulary,
)
from longshot.operators.keyed import join_lookup
from longshot.session import materialize_iteration

SCRIPTS = (
    "Other",
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")

# Repetition is detected on word 8-grams; entropy is computed over 50-word chunks.
_REPEAT_DOUBLING_STEPS = 3
_ENTROPY_WORDS = 50

_CHAR_CLASSES = (
    r"[\x20\x09-\x0D]",
    r"[#*$%&|<>]",
    r"\p{L}",
    *(rf"\p{{{s}}}" for s in SCRIPTS[1:]),
)
_SPACE, _SYMBOL, _FIRST_SCRIPT = 1, 2, 3
_MEASURES_SCHEMA = (
    "doc_id long, digest long, lang string, script string, n_words long, word_chars long, "
    "n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds, and tolerances around the median for each language and script.

    Metrics are noisier for short texts, so each tolerance is scaled by
    ``1 + noise / sqrt(n_words)``. ``min_entropy`` and ``max_latin_fallback`` are absolute limits
    that apply even when low-quality text is common enough to determine the median.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    shorter_tokens: float = 0.15
    longer_tokens: float = 1.0
    more_fallback: float = 0.1
    less_entropy: float = 0.06
    noise: float = 5.0
    min_entropy: float = 0.5
    max_latin_fallback: float = 0.5


def _count_repeated_words(words: Ragged, offsets: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated n-grams, using prefix doubling for exact n-gram ids."""
    word_ids = Ragged(numbered(words.to_binary())[1], offsets)
    ngram_ids, width = word_ids.values, 1
    for _ in range(_REPEAT_DOUBLING_STEPS):
        ngram_ids = numbered(ngram_ids[:-width] << 32 | ngram_ids[width:])[1]
        width = 2 * width
    text_ids = word_ids.owners
    starts = concat_ranges(offsets[:-1], np.maximum(word_ids.lengths - width + 1, 0))
    _, text_ngram_ids = numbered(text_ids[starts] << 32 | ngram_ids[starts])
    repeat_starts = starts[np.bincount(text_ngram_ids)[text_ngram_ids] > 1]
    is_repeated = np.zeros(len(text_ids), bool)
    for step in range(width):
        is_repeated[repeat_starts + step] = True
    return np.bincount(text_ids[is_repeated], minlength=len(word_ids))


def _count_repeated_lines(raw: bytes) -> int:
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _safe_divide(part: np.ndarray, total: np.ndarray) -> pa.Array:
    return pa.array(part / np.where(total > 0, total, 1), mask=total <= 0)


class _FertilityScorer:
    """Scores texts with two tokenisers. The tiktoken ids are offset past the SentencePiece ids."""

    def __init__(self, model_proto: bytes, rank_data: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ranks = {
            token: len(self._pieces) + rank
            for token, rank in parse_ranks(rank_data).items()
        }
        self._bytes = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        self._is_fallback[: len(self._pieces)] = self._pieces.is_byte(
            [*range(len(self._pieces))]
        )
        self._classes = character_classes(_CHAR_CLASSES)
        self._cache = WordCache(capacity=2**19)

    def _encode_words(self, words: Ragged) -> Ragged:
        strings = words.to_binary().cast(pa.string()).to_pylist()
        piece_ids = self._pieces.encode(strings, num_threads=1)
        token_ids = [
            ids + self._bytes.encode_ordinary(f" {word}")
            for word, ids in zip(strings, piece_ids)
        ]
        return Ragged.of_rows(token_ids, np.uint32)

    def measure(self, texts: pa.Array) -> dict:
        utf8 = Ragged.of_binary(texts)
        chars = code_points(texts)
        n_classes = len(_CHAR_CLASSES) + 1
        bins = chars.owners * n_classes + self._classes.take(chars.values)
        class_counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(
            -1, n_classes
        )
        script_counts = class_counts[:, _FIRST_SCRIPT:]
        word_chars = chars.lengths - class_counts[:, _SPACE]

        in_word = ~is_space(utf8.values)
        spans = runs(in_word, utf8.offsets)
        words = Ragged(
            utf8.values.compress(in_word), lengths_to_offsets(spans.ends - spans.starts)
        )
        tokens = self._cache.words(words, self._encode_words)
        tokens_by_text = tokens.joined(spans.offsets)
        n_pieces = tokens_by_text.where(tokens.values < len(self._pieces)).lengths
        n_fallbacks = tokens_by_text.where(
            self._is_fallback.take(tokens.values)
        ).lengths
        script_ids = pa.array(
            script_counts.argmax(axis=1), mask=~script_counts.any(axis=1)
        )
        return {
            "script": pa.array(SCRIPTS).take(script_ids),
            "n_words": np.diff(spans.offsets),
            "word_chars": word_chars,
            "n_symbols": class_counts[:, _SYMBOL],
            "n_dup_lines": list(
                map(_count_repeated_lines, utf8.to_binary().to_pylist())
            ),
            "n_repeat_words": _count_repeated_words(words, spans.offsets),
            "chars_per_token": _safe_divide(2 * word_chars, tokens_by_text.lengths),
            "fallback_share": _safe_divide(n_fallbacks, n_pieces),
            "token_entropy": self._entropy(tokens, np.diff(spans.offsets)),
        }

    def _entropy(self, tokens: Ragged, n_words: np.ndarray) -> pa.Array:
        n_chunks = -(-n_words // _ENTROPY_WORDS)
        chunk_to_text = np.repeat(np.arange(len(n_words)), n_chunks)
        chunk_ids = (
            concat_ranges(lengths_to_offsets(n_chunks)[:-1] * _ENTROPY_WORDS, n_words)
            // _ENTROPY_WORDS
        )
        keys = np.repeat(chunk_ids << 32, tokens.lengths) | tokens.values
        keys, counts = np.unique(keys, return_counts=True)
        chunk_ids, is_tiktoken = keys >> 32, keys.astype(np.uint32) >= len(self._pieces)
        totals = np.bincount(2 * chunk_ids + is_tiktoken, counts)[
            2 * chunk_ids + is_tiktoken
        ]

        def sum_by_text(bits: np.ndarray) -> np.ndarray:
            return np.bincount(
                chunk_to_text[chunk_ids], counts * bits, minlength=len(n_words)
            )

        return _safe_divide(
            sum_by_text(np.log2(totals / counts)), sum_by_text(np.log2(totals))
        )


def measure(docs: DataFrame, sentencepiece_path: str, tiktoken_path: str) -> DataFrame:
    """Compute counts and token metrics over the full text of each row.

    ``sentencepiece_path`` is a SentencePiece model with byte fallback and ``tiktoken_path`` is a
    ``.tiktoken`` file. Text is split on ASCII whitespace and each word is tokenised separately.

    - ``chars_per_token``: non-whitespace code points divided by the tokenisers' mean token count.
    - ``fallback_share``: the fraction of SentencePiece tokens that are byte fallbacks.
    - ``token_entropy``: token entropy within 50-word chunks, normalised by the entropy if all
      tokens were distinct. Chunking makes the metric independent of text length.
    - ``script``: the script with the most letters, or null if there are no letters. Ties are
      broken by the order of ``SCRIPTS``.

    Null or blank texts get zero counts and null metrics. A missing ``lang`` is treated as null.
    """
    scorer = WorkerCache(
        docs.sparkSession,
        _FertilityScorer,
        *map(read_vocabulary, (sentencepiece_path, tiktoken_path)),
    )
    texts = select_keyed_text(docs, *_language_columns(docs))
    texts = (
        texts
        if _language_columns(docs)
        else texts.withColumn("lang", F.lit(None).cast("string"))
    )
    return map_blocks(
        texts, lambda block: scorer.get().measure(block["text"]), _MEASURES_SCHEMA
    )


def _language_columns(docs: DataFrame) -> list[str]:
    return ["lang"] if "lang" in docs.columns else []


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < rules.min_words) | is_repetitive


def compute_baseline_measures(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute baseline metrics (the ``usual`` column) per ``lang`` and ``script``.

    Only texts that pass the base rules are used. The medians of a group's ``n`` texts are shrunk
    towards the script-wide medians with weight ``1 / n**2``. This stops a single text from setting
    its own thresholds, while barely affecting languages with many texts.

    Texts are deduplicated. Values are rounded to three decimals to bound each task's histogram.
    """
    rounded = (F.round(name, 3).alias(name) for name in MEASURES)
    eligible = metrics.where(~_fails_base_rules(rules)).select(
        "lang", "script", "digest", *rounded
    )
    eligible = eligible.distinct()
    medians = F.struct(*(F.median(name).alias(name) for name in MEASURES))
    language_stats = eligible.groupBy("lang", "script").agg(
        medians.alias("own"), F.count("*").alias("n")
    )
    script_stats = eligible.groupBy("script").agg(medians.alias("wider"))
    observed = F.col("own")
    prior = F.col("wider")
    shrinkage = F.col("n") ** -2
    smoothed = (
        (observed[name] + (prior[name] - observed[name]) * shrinkage).alias(name)
        for name in MEASURES
    )
    baseline = F.struct(*smoothed).alias("usual")
    return join_lookup(language_stats, script_stats, ["script"]).select(
        "lang", "script", baseline
    )


def evaluate_quality(
    docs: DataFrame,
    sentencepiece_path: str,
    tiktoken_path: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the output of ``measure`` with ``base_failed``, ``kept`` and any rejection ``reason``.

    Null and blank texts fail the base rules. Rows with a null ``lang`` get their own baselines, and
    values exactly on a threshold pass. Duplicate rows and rows with a null ``doc_id`` are
    preserved, empty input gives empty output, and extra columns are ignored.
    """
    metrics = materialize_iteration(measure(docs, sentencepiece_path, tiktoken_path))
    scale = 1 + rules.noise / F.sqrt(F.greatest("n_words", F.lit(1)))
    length, fallback, entropy = map(F.col, MEASURES)
    baseline_length, baseline_fallback, baseline_entropy = (
        F.col("usual")[name] for name in MEASURES
    )
    is_latin = F.coalesce("script", F.lit("Latin")) == "Latin"
    reason = (
        F.when(_fails_base_rules(rules), "base")
        .when(
            fallback > baseline_fallback + rules.more_fallback * scale, "byte_fallback"
        )
        .when(is_latin & (fallback > rules.max_latin_fallback), "byte_fallback")
        .when(
            length < baseline_length * (1 - rules.shorter_tokens * scale),
            "short_tokens",
        )
        .when(
            length > baseline_length * (1 + rules.longer_tokens * scale), "long_tokens"
        )
        .when(
            entropy < baseline_entropy * (1 - rules.less_entropy * scale), "low_entropy"
        )
        .when(entropy < rules.min_entropy, "low_entropy")
    )
    return join_lookup(
        metrics, compute_baseline_measures(metrics, rules), ["lang", "script"]
    ).select(
        *metrics.columns,
        _fails_base_rules(rules).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def drop_rejected(
    docs: DataFrame,
    sentencepiece_path: str,
    tiktoken_path: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    rejected = evaluate_quality(docs, sentencepiece_path, tiktoken_path, rules).where(
        ~F.col("kept")
    )
    return exclude_documents(docs, rejected, *_language_columns(docs))
