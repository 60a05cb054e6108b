import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardrisk.llm import bpe
from tests.llm.support import collect_by_id, generate_words, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long"
DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioulnrst")


def text(seed, num_words):
    """Generate text in a synthetic language."""
    return " ".join(generate_words(seed, num_words)).translate(DIGITS_TO_LETTERS)


def write_documents(spark, data_dir, rows):
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).coalesce(2)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, text(50, 20))], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        1: text(1, 300),
        2: text(1, 295),
        3: f"{text(3, 100)} {text(1, 60)}",
        4: f"{text(4, 100)} {text(50, 10)}",
        5: text(5, 30_000),
        6: text(1, 70),
        7: "12 34 !",
        8: "",
        9: None,
    }
    rows = [(n, doc_text, "xx", len(doc_text or "")) for n, doc_text in texts.items()]
    rows += [rows[0], (10, "漢字 " * 9, None, None), (None, text(11, 20), "xx", 0)]
    docs_df, stage_outputs = write_documents(spark, tmp_path, rows), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})

    assert [*map(set, stage_outputs)] == [
        {1, 2, 3, 4, 5, 6, None},
        {1, 3, 4, 5, 6},
        {1, 3, 4, 5},
        {1, 3, 5},
        {1, 3, 5},
    ]
    deduped_text = f"{text(3, 100)} "
    assert (stage_outputs[2][3].text, stage_outputs[2][3].n_chars) == (
        deduped_text,
        len(deduped_text),
    )
    assert stage_outputs[3][1] == stage_outputs[0][1]
    token_ids = Tokenizer.from_file(bpe.get_tokenizer_path()).encode(deduped_text).ids
    assert (collect_by_id(docs_df)[3].ids, collect_by_id(docs_df)[3].n_tokens) == (
        token_ids,
        len(token_ids),
    )


def test_language_filter_without_labels_keeps_texts_with_letters(spark, tmp_path):
    docs_df = write_documents(
        spark, tmp_path, [(1, "word", None, 4), (2, "1", None, 1)]
    )
    assert list(
        collect_by_id(
            corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
        )
    ) == [1]


@pytest.mark.parametrize(
    "rows", [[], [(1, "one word", "xx", None)]], ids=["empty", "single"]
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    write_documents(spark, tmp_path, rows)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "ids", "decoded", "n_tokens"]
    assert [row.decoded for row in result_df.collect()] == ["one</w> word</w>"] * len(
        rows
    )
