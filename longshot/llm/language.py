"""Hierarchical language identification: predict the family, then the language within it.

All classifiers are linear SVMs over hashed character n-grams. Each family has a one-vs-rest
classifier, and each pair of languages in a family has a one-vs-one classifier dedicated to
separating that pair. Classifiers are trained in parallel tasks on a bounded sample and applied to
full texts without a shuffle. Weights are stored in the shared folder, and each task loads them on
demand for the families it encounters.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.llm.arrays import Ragged, lengths_to_offsets
from longshot.llm.documents import select_keyed_text, valid_utf8_text
from longshot.llm.tasks import WorkerCache, map_blocks
from longshot.llm.texts import TermTokenizer
from longshot.llm.token_shards import arrow_uri
from longshot.operators.reshape import stack_columns
from longshot.session import materialize_iteration, scratch_folder
from longshot.sources.files import Folder

UNDETERMINED = "und"

# ISO 639-1 codes of related languages. Any other language is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "bantu": ("rw", "sn", "sw", "xh", "zu"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

FEATURE_BITS = 16
LONGEST_NGRAM = 4

# Classifiers are stored and loaded by partition ("shelf"). At 256 KB per classifier, a worker
# caches at most 80 MB.
_SHELF_CLASSIFIERS, _LOADED_SHELVES = 32, 10
_SNIPPET_CHARS = 24
_HASH_MULTIPLIER = 0x9E3779B1
_N_FEATURES = 1 << FEATURE_BITS


def get_language_family(language: str) -> str:
    """Return the family of a language tag such as ``pt`` or ``pt-BR``."""
    code = language.lower().replace("_", "-").partition("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes), code)


class _ClassifierWeights:
    """Loads weight vectors (bias last) by classifier id, with an LRU cache of partitions."""

    def __init__(self, uri: str):
        self._uri, self._shelves = uri, {}

    def __getitem__(self, number: int) -> np.ndarray:
        partition, row = divmod(number, _SHELF_CLASSIFIERS)
        weights = (
            self._shelves.pop(partition)
            if partition in self._shelves
            else self._load(partition)
        )
        if len(self._shelves) == _LOADED_SHELVES:
            del self._shelves[next(iter(self._shelves))]
        self._shelves[partition] = weights
        return weights[row]

    def _load(self, partition: int) -> np.ndarray:
        fs, path = FileSystem.from_uri(arrow_uri(self._uri))
        table = pq.read_table(
            f"{path}/shelf={partition}", filesystem=fs, use_threads=False
        )
        rows = table["classifier"].to_numpy() % _SHELF_CLASSIFIERS
        weights = np.zeros((_SHELF_CLASSIFIERS, _N_FEATURES + 1), np.float32)
        weights[rows, table["bucket"].to_numpy()] = table["weight"].to_numpy()
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages grouped by family, and the ``uri`` of its sparse weights table.

    Classifier ids start at 0: one per family, followed by each family's pairwise classifiers.
    """

    families: tuple[tuple[str, ...], ...]
    uri: str

    @property
    def weights(self) -> np.ndarray:
        """The full weight matrix, one row per classifier (bias last), to inspect small models."""
        store = _ClassifierWeights(self.uri)
        return np.array(
            [store[i] for i in range(_pairwise_classifier_offsets(self.families)[-1])]
        )


def _pairwise_classifier_offsets(families: tuple) -> list[int]:
    """Return each family's first pairwise classifier id, followed by the total classifier count."""
    pair_counts = [len(family) * (len(family) - 1) // 2 for family in families]
    return (len(families) + lengths_to_offsets(pair_counts)).tolist()


def _get_classifier_targets(
    families: tuple, language: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the classifiers trained on a language, and its label (+1 or -1) in each."""
    family_id = next(i for i, family in enumerate(families) if language in family)
    size = len(families[family_id])
    index = families[family_id].index(language)
    other_indices = np.delete(np.arange(size), index)
    first = np.minimum(other_indices, index)
    second = np.maximum(other_indices, index)
    pairwise_ids = (
        _pairwise_classifier_offsets(families)[family_id]
        + first * (2 * size - first - 1) // 2
        + second
        - first
        - 1
    )
    family_ids = np.arange(len(families))
    return np.append(family_ids, pairwise_ids), np.where(
        np.append(family_ids == family_id, index < other_indices), 1, -1
    )


def _extract_features(
    tokenizer: TermTokenizer, texts: pa.Array
) -> tuple[Ragged, Ragged]:
    """Return each text's n-gram buckets and square-rooted relative frequencies (unit L2 norm)."""
    normalized = tokenizer.fold(texts)
    bounds = np.concatenate([normalized.offsets[:-1], normalized.offsets[1:]])
    padded = Ragged(
        np.insert(normalized.values, bounds, 0),
        lengths_to_offsets(normalized.lengths + 2),
    )
    rows = padded.owners.astype(np.uint32) << FEATURE_BITS
    hashes = np.zeros(len(rows) + 1, np.uint32)
    keys = []
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15) + padded.values[offset:] + 1
        hashes *= _HASH_MULTIPLIER
        in_same_text = rows[: len(hashes)] == rows[offset:]
        keys.append(
            (rows[offset:] | hashes >> (32 - FEATURE_BITS)).compress(in_same_text)
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1, dtype=np.uint32))
    values = np.sqrt(counts / np.bincount(rows, counts)[rows], dtype=np.float32)
    return Ragged((keys % _N_FEATURES).astype(np.int32), offsets), Ragged(
        values, offsets
    )


def _build_letter_tokenizer() -> TermTokenizer:
    return TermTokenizer(r"[\p{L}\p{M}]")


def _fit_svm(examples: pa.Table, cost: float, epochs: int = 30) -> np.ndarray:
    """Fit a squared-hinge SVM by dual coordinate descent (Hsieh et al., ICML 2008)."""
    features = [
        (
            batch["buckets"][row].values.to_numpy(),
            batch["shares"][row].values.to_numpy(),
        )
        for batch in examples.to_batches()
        for row in range(batch.num_rows)
    ]
    labels = examples["sign"].to_pylist()
    order = pc.sort_indices(
        examples, [("ticket", "ascending"), ("sign", "ascending")]
    ).to_numpy()
    weights = np.zeros(_N_FEATURES + 1)
    duals = np.zeros(len(features))
    ridge = 1 / (2 * cost)
    permute = np.random.default_rng(0).permutation
    for _ in range(epochs):
        previous_duals = duals.copy()
        for row in permute(order):
            (buckets, values), label = features[row], labels[row]
            gradient = (
                label * (weights[buckets] @ values + weights[-1])
                - 1
                + ridge * duals[row]
            )
            if step := max(-gradient / (2 + ridge), -duals[row]):
                duals[row] += step
                weights[buckets] += step * label * values
                weights[-1] += step * label
        if np.abs(duals - previous_duals).max() < 0.01:
            break
    return weights.astype(np.float32)


def _sample_lowest_hashes(
    hashes: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Select the ``quota`` lowest hashes per language.

    Hashes are uniformly distributed, so most rows can be filtered out before ranking.
    """
    fractions = [(2 * quota + 100) / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    candidates = hashes.where(F.col("ticket") < fraction * 2.0**63)
    return candidates.withColumn("place", rank).where(F.col("place") <= quota)


def train(
    labelled: DataFrame,
    per_language: int = 1000,
    max_examples: int = 8000,
    cost: float = 4.0,
) -> LanguageModel:
    """Train a model on a sample of the input, reading only ``text`` and ``lang``.

    The sample takes each language's distinct texts with the lowest hashes, capped at both
    ``per_language`` and an equal share of ``max_examples``. Each text is used in full and again as
    a short prefix, to improve accuracy on short texts. Rows with a null ``lang`` or no letters are
    dropped; if none remain, the model is empty. If there are more than ``max_examples`` languages,
    only those with the most texts are included.
    """
    spark = labelled.sparkSession
    eligible = labelled.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    eligible = eligible.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    eligible = eligible.withColumn(
        "ticket", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    hashes = materialize_iteration(eligible.select("lang", "ticket").distinct())
    counts_df = hashes.groupBy("lang").count()
    counts = dict(counts_df.orderBy(F.desc("count"), "lang").take(max_examples))
    by_family = defaultdict(list)
    for language in sorted(counts):
        by_family[get_language_family(language)].append(language)
    families = tuple(map(tuple, by_family.values()))
    folder = Folder(spark, scratch_folder(spark, "languages"))
    model = LanguageModel(families, folder.uri)
    if not families:
        return model

    sampled_hashes = _sample_lowest_hashes(
        hashes, counts, max(1, min(per_language, max_examples // len(counts)))
    )
    sample = eligible.join(
        F.broadcast(sampled_hashes), ["lang", "ticket"], "semi"
    ).distinct()
    texts = stack_columns(text=[F.col("text"), F.left("text", F.lit(_SNIPPET_CHARS))])
    sample = sample.select("lang", texts).withColumn("ticket", F.xxhash64("text"))

    tokenizer = WorkerCache(spark, _build_letter_tokenizer)

    def featurize_block(block: pa.RecordBatch) -> dict:
        buckets, values = _extract_features(tokenizer.get(), block["text"])
        targets = zip(
            *(
                _get_classifier_targets(families, language)
                for language in block["lang"].to_pylist()
            )
        )
        columns = (
            *(Ragged.of_rows(field, np.int32) for field in targets),
            buckets,
            values,
        )
        names = ("classifier", "sign", "buckets", "shares")
        return {name: column.to_lists() for name, column in zip(names, columns)}

    def fit_classifier(examples: pa.Table) -> pa.Table:
        weights = _fit_svm(examples, cost)
        buckets = np.append(np.flatnonzero(weights[:-1]), _N_FEATURES).astype(np.int32)
        classifier_ids = pa.repeat(examples["classifier"][0], len(buckets))
        return pa.table(
            {
                "classifier": classifier_ids,
                "bucket": buckets,
                "weight": weights[buckets],
            }
        )

    schema = (
        "ticket long, buckets array<int>, shares array<float>, "
        "classifier array<int>, sign array<int>"
    )
    exploded_targets = F.inline(F.arrays_zip("classifier", "sign"))
    examples = map_blocks(sample, featurize_block, schema).select(
        "ticket", "buckets", "shares", exploded_targets
    )
    weights_df = examples.groupBy("classifier").applyInArrow(
        fit_classifier, "classifier int, bucket int, weight float"
    )
    output_df = weights_df.withColumn(
        "shelf", F.floor(F.col("classifier") / _SHELF_CLASSIFIERS)
    )
    output_df.write.partitionBy("shelf").parquet(folder.path)
    return model


def _predict_languages(
    families: tuple,
    weights: _ClassifierWeights,
    buckets: Ragged,
    feature_values: Ragged,
) -> tuple[np.ndarray, np.ndarray]:
    """Predict each text's language, scored by its family margin and minimum pairwise margin."""

    def iter_margins(first_id: int, rows: np.ndarray) -> Iterator[np.ndarray]:
        indices = buckets.take(rows).values.astype(np.intp)
        features = feature_values.take(rows)
        for coef in map(weights.__getitem__, count(first_id)):
            yield np.add.reduceat(
                coef.take(indices) * features.values, features.offsets[:-1]
            ) + coef[-1]

    def to_confidence(margin: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(2 * margin.astype(float))) / 2

    family_margins = np.array(
        list(islice(iter_margins(0, np.arange(len(buckets))), len(families)))
    )
    languages = np.empty(len(buckets), object)
    scores = to_confidence(family_margins.max(axis=0))
    family_ids = family_margins.argmax(axis=0)
    pairwise_offsets = _pairwise_classifier_offsets(families)
    for family_id in np.unique(family_ids):
        family, rows = families[family_id], np.flatnonzero(family_ids == family_id)
        votes, min_margins = (
            np.full((len(family), len(rows)), initial) for initial in (0, np.inf)
        )
        pairwise_margins = zip(
            combinations(range(len(family)), 2),
            iter_margins(pairwise_offsets[family_id], rows),
        )
        for (positive, negative), margin in pairwise_margins:
            for candidate, signed_margin in ((positive, margin), (negative, -margin)):
                votes[candidate] += signed_margin > 0
                min_margins[candidate] = np.minimum(
                    min_margins[candidate], signed_margin
                )
        min_confidence = to_confidence(min_margins)
        best_indices = (votes + min_confidence / 2).argmax(axis=0)
        languages[rows] = np.array(family, object)[best_indices]
        scores[rows] *= min_confidence[best_indices, np.arange(len(rows))]
    return languages, scores


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1], using only each row's full text.

    Within the predicted family, the language with the most pairwise votes is chosen. Ties are
    broken by the highest minimum margin, then alphabetically. Null texts and texts without letters
    get ``und`` and a score of 0, as do all texts if the model is empty. Duplicate rows and rows
    with a null ``doc_id`` are preserved, empty input gives empty output, and extra columns are
    ignored.
    """
    families = model.families
    resources = WorkerCache(
        docs.sparkSession,
        lambda uri: (_build_letter_tokenizer(), _ClassifierWeights(uri)),
        model.uri,
    )

    def predict_block(block: pa.RecordBatch) -> dict:
        has_letter = pc.match_substring_regex(block["text"], r"\p{L}").fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        languages = np.full(len(block), UNDETERMINED, object)
        scores = np.zeros(len(block))
        if families and rows.size:
            tokenizer, weights = resources.get()
            features = _extract_features(tokenizer, block["text"].take(rows))
            languages[rows], scores[rows] = _predict_languages(
                families, weights, *features
            )
        return {"lang_pred": languages, "score": scores}

    texts = select_keyed_text(docs).drop("digest")
    return map_blocks(
        texts, predict_block, "doc_id long, lang_pred string, score double"
    )
