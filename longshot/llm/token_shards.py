"""Sharded storage for a tokenised corpus that can be read, counted and searched while compressed.

A corpus folder contains ``shards/*.npz`` and a Parquet ``manifest`` that lists them. Each shard is
one wavelet matrix over the token ids of consecutive documents, plus their document ids and offsets.
Tasks write to a unique temporary file and then rename it, so retries are idempotent.
Spark commits the manifest last, and readers only see the shards it lists.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from longshot.llm.arrays import Ragged, lengths_to_offsets
from longshot.llm.documents import DOCUMENT_KEY, select_keyed_text
from longshot.llm.tasks import WorkerCache, blocks
from longshot.llm.vocabularies import WordCache, is_split_boundary, read_vocabulary
from longshot.llm.wavelet import BitPlane, WaveletMatrix
from longshot.sources.files import Folder

_MANIFEST = "task long, part long, file string, n_docs long, n_tokens long"
_WORDS_PER_CALL = 64
# Maps Hadoop file system schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(uri: str) -> str:
    """Convert a Spark URI to one that ``pyarrow.fs`` can open."""
    scheme, colon, rest = uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def _splits_at_spaces(config: dict) -> bool:
    """Return whether splitting text at ``is_split_boundary`` leaves its token ids unchanged."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )


class LibraryEncoder:
    """Encoder backed by a ``tokenizers`` file, with a word cache for byte-level tokenisers."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = None
        if _splits_at_spaces(json.loads(tokenizer_json)):
            self._cache = WordCache()
            sizes = {
                token_id: len(token)
                for token, token_id in tokenizer.get_vocab().items()
            }
            for token_id, token in tokenizer.get_added_tokens_decoder().items():
                sizes[token_id] = len(token.content.encode())
            self._token_bytes = np.array(
                [sizes.get(i, 0) for i in range(max(sizes) + 1)]
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._cache is None:
            return self._encode_whole(texts)
        return self._cache.texts(texts, self._encode_words)

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        texts = texts.cast(pa.string()).fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return Ragged.of_rows([encoding.ids for encoding in encodings], np.uint32)

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words in concatenated chunks, then map token ids back to words by byte offset."""
        is_chunk_start = ~is_split_boundary(words.values, words.offsets[:-1])
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = words.joined(np.append(np.flatnonzero(is_chunk_start), len(words)))
        ids = self._encode_whole(chunks.to_binary()).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )


class TokenShard:
    """A shard file. Document ``doc_ids[i]`` spans ``tokens[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, doc_ids: pa.Array, offsets: np.ndarray, tokens: WaveletMatrix):
        self.doc_ids = doc_ids
        self.offsets = offsets
        self.tokens = tokens

    def save(self, uri: str) -> None:
        """Write the shard atomically, removing the temporary file on failure."""
        arrays = {
            "doc_ids": self.doc_ids.fill_null(0).to_numpy(),
            "lacks_id": self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            "offsets": self.offsets,
            "symbols": self.tokens.symbols,
            "counts": self.tokens.counts,
            "depths": self.tokens.depths,
        }
        for level, plane in enumerate(self.tokens.planes):
            arrays |= {f"plane{level}": plane.words, f"ranks{level}": plane.directory}
        fs, path = FileSystem.from_uri(arrow_uri(uri))
        temp_path = f"{path}.{uuid.uuid4().hex}.attempt"
        try:
            with fs.open_output_stream(temp_path) as stream:
                np.savez(stream, **arrays)
            fs.move(temp_path, path)
        except Exception:
            with suppress(OSError):
                fs.delete_file(temp_path)
            raise

    @classmethod
    def load(cls, uri: str) -> "TokenShard":
        """Read a shard and verify its checksums. Does not require a Spark session."""
        fs, path = FileSystem.from_uri(arrow_uri(uri))
        with fs.open_input_file(path) as stream, np.load(stream) as arrays:
            depths = arrays["depths"]
            planes = [
                BitPlane(arrays[f"plane{level}"], arrays[f"ranks{level}"])
                for level in range(depths.max(initial=0))
            ]
            tokens = WaveletMatrix(arrays["symbols"], arrays["counts"], depths, planes)
            doc_ids = pa.array(arrays["doc_ids"], mask=arrays["lacks_id"])
            return cls(doc_ids, arrays["offsets"], tokens)


def _split_into_shards(
    encoded_blocks: Iterator[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[TokenShard]:
    """Start a new shard at the first document at or after each multiple of ``shard_tokens``."""

    def build_shard(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> TokenShard:
        doc_ids, lengths, ids = zip(*parts)
        tokens = WaveletMatrix.of(np.concatenate(ids))
        return TokenShard(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            tokens,
        )

    pending, current_shard, token_offset = [], 0, 0
    for doc_ids, ids in encoded_blocks:
        shard_ids = (token_offset + ids.offsets[:-1]) // shard_tokens
        token_offset += len(ids.values)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(ids)]
        ):
            if shard_ids[start] != current_shard:
                yield build_shard(pending)
                pending, current_shard = [], shard_ids[start]
            values = ids.values[ids.offsets[start] : ids.offsets[end]]
            pending.append(
                (doc_ids.take(np.arange(start, end)), ids.lengths[start:end], values)
            )
    if pending:
        yield build_shard(pending)


class TokenCorpus:
    """A corpus of token shards in ``folder``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        shard_tokens: int = 2**21,
    ) -> None:
        """Tokenise each text in full, append ``eos_id`` and write shards ordered by ``doc_id``.

        A null or empty text produces only the EOS token, and a very long text enlarges its shard.
        Null ids sort first, rows with the same id are ordered by text hash, and duplicate rows
        are preserved. Empty input produces no shards. Other columns are ignored.
        Fails if the folder already contains a corpus.
        """
        encoder = WorkerCache(
            self._spark, LibraryEncoder, read_vocabulary(tokenizer_path)
        )
        self._folder.make_folder("shards")
        root = self._folder.uri

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.Array, Ragged]]:
            for block in blocks(batches):
                ids = encoder.get().encode(block["text"])
                ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
                yield block["doc_id"], Ragged(
                    ids_with_eos, lengths_to_offsets(ids.lengths + 1)
                )

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for part, shard in enumerate(
                _split_into_shards(encode_batches(batches), shard_tokens)
            ):
                file = f"shards/{partition_id:06d}-{part:05d}.npz"
                shard.save(f"{root}/{file}")
                sizes = {
                    "n_docs": [len(shard.doc_ids)],
                    "n_tokens": [len(shard.tokens)],
                }
                yield pa.record_batch(
                    {"task": [partition_id], "part": [part], "file": [file], **sizes}
                )

        sorted_df = (
            select_keyed_text(docs)
            .repartitionByRange(*DOCUMENT_KEY)
            .sortWithinPartitions(*DOCUMENT_KEY)
        )
        sorted_df.mapInArrow(write_shards, _MANIFEST).write.parquet(
            self._folder.child("manifest")
        )

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``n_docs``, ``n_tokens`` and ``start`` token offset."""
        shards = self._spark.read.schema(_MANIFEST).parquet(
            self._folder.child("manifest")
        )
        n_tokens = F.col("n_tokens")
        # The unpartitioned window only sees one row per write task, regardless of corpus size.
        task_totals = shards.groupBy("task").agg(F.sum(n_tokens).alias("n_tokens"))
        task_offset = F.sum(n_tokens).over(Window.orderBy("task")) - n_tokens
        part_offset = (
            F.sum(n_tokens).over(Window.partitionBy("task").orderBy("part")) - n_tokens
        )
        return shards.join(
            task_totals.select("task", task_offset.alias("before")), "task"
        ).select(
            "file", "n_docs", "n_tokens", (F.col("before") + part_offset).alias("start")
        )

    def _each_shard(
        self, func: Callable[[TokenShard, int], dict], schema_ddl: str
    ) -> DataFrame:
        root = self._folder.uri

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    shard = TokenShard.load(f"{root}/{row['file']}")
                    yield from blocks([pa.record_batch(func(shard, row["start"]))])

        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.manifest()
            .repartition(n_partitions)
            .mapInArrow(map_partition, schema_ddl)
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian values)."""

        def decode_shard(shard: TokenShard, start: int) -> dict:
            ids = Ragged(shard.tokens.decode(), shard.offsets)
            return {
                "doc_id": shard.doc_ids,
                "start": start + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }

        return self._each_shard(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each ``token``, using two rank queries per shard."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: TokenShard, _: int) -> dict:
            counts = [shard.tokens.count(token) for token in tokens]
            return {
                "token": pa.array(tokens, pa.int64()),
                "count": pa.array(counts, pa.int64()),
            }

        shard_counts = self._each_shard(count_tokens, "token long, count long")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id``, document ``offset`` and corpus ``position`` of each occurrence."""

        def find_occurrences(shard: TokenShard, start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
                "position": start + positions,
            }

        return self._each_shard(
            find_occurrences, "doc_id long, offset long, position long"
        )
