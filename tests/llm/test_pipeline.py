"""End-to-end tests for the corpus pipeline. The injected email address is synthetic."""

import struct
from pathlib import Path

import corpus_pipeline
from longshot.llm import queries
from longshot.llm.vocabularies import read_vocabulary, vocabulary_file
from longshot.session import materialize_iteration
from tests.llm.support import (
    sorted_rows,
    documents,
    create_df,
    edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.llm.test_bpe import load_reference_encoder

BENCHMARK_ITEM = generate_prose("item", 40)


def create_data_folder(spark, folder, docs):
    docs.write.parquet(str(folder / "documents.parquet"))
    benchmark = create_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    )
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def redact_unique_words(words, other_rows):
    def get_prefix(word):
        return word[: min(len(word) // 2, 3)]

    known_words = {word for _, text in other_rows for word in text.split()}
    masks_by_prefix = {get_prefix(word): f"{get_prefix(word)}*" for word in known_words}
    return [
        (
            word
            if word in known_words
            else masks_by_prefix.get(get_prefix(word), "[REMOVED]")
        )
        for word in words
    ]


def test_each_stage_handles_dirty_rows_and_preserves_clean_rows(spark, tmp_path):
    long_text = generate_prose("copied", 3000)
    private_text = generate_prose("private", 200)
    clean_rows = [(n, generate_prose(n, 200)) for n in range(100, 140)] + [
        (200, long_text)
    ]
    dirty_rows = [
        (201, long_text + " again"),
        (202, " ".join(f"{word}$$$" for word in generate_prose("junk", 200).split())),
        (203, f"{generate_prose('leak', 200)} {BENCHMARK_ITEM}"),
        (204, f"{private_text} ada@mail.example"),
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows() + clean_rows + dirty_rows)
    )
    folder = create_data_folder(spark, tmp_path, docs)
    input_dtypes = docs.dtypes
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_iteration(stage(spark, docs, folder))
        remaining_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in sorted_rows(
                    docs.where("doc_id > 200").select("doc_id")
                )
            ]
        )
    assert remaining_ids_by_stage == [[201, 203, 204], [203, 204], [204], [204], [204]]

    valid_edge_rows = {
        row for row in edge_case_rows() if len((row[1] or "").split()) >= 20
    }
    redacted_text = " ".join(
        redact_unique_words(private_text.split(), [*valid_edge_rows, *clean_rows])
    )
    assert redacted_text != private_text
    expected = [*valid_edge_rows, *clean_rows, (204, f"{redacted_text} [EMAIL]")]
    assert sorted_rows(docs.select("doc_id", "text")) == sorted_rows(expected)
    encode = load_reference_encoder(read_vocabulary(vocabulary_file(queries.BPE_RANKS)))
    for row in records(docs):
        assert row["ids"] == struct.pack(f"<{row['n_tokens']}I", *encode(row["text"]))


def test_handles_empty_corpus_and_cleans_up_intermediate_results(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, create_data_folder(spark, tmp_path, documents(spark, []))
    )
    assert (result.columns, result.count()) == (
        ["doc_id", "n_tokens", "ids", "text"],
        0,
    )
    output_dir = Path(result.inputFiles()[0].removeprefix("file:")).parent
    assert list(output_dir.parent.iterdir()) == [output_dir]
