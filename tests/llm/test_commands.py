import pytest

from slumpcast.llm.cli import main
from tests.llm import corpora
from tests.llm.corpora import generate_text, tokenizer_file
from tests.support import collect_sorted

# All texts, the licence notice and the URLs are synthetic test data.
PASSAGE = generate_text("passage", 100)
ITEM = generate_text("item", 12)
ARTICLE = generate_text("article", 50)
TEXTS = [
    "too short, under the MIT license",
    ARTICLE,
    ARTICLE,
    f"{generate_text(3, 300)} 3{PASSAGE}",
    f"{generate_text(4, 300)} 4{PASSAGE}",
    f"{generate_text(5, 40)} {ITEM}",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command on a small corpus and returns the output path."""
    tables = {
        "documents": [
            (doc_id, text, "xx", "site", len(text)) for doc_id, text in enumerate(TEXTS)
        ],
        "benchmark": [(1, ITEM)],
        "pages": [
            (1, "http://a.example/", "<p>a</p>"),
            (2, "http://b.example/", "<p>b</p>"),
        ],
    }
    corpora.write(tmp_path, tables)

    def run_command(command, input_table, *options):
        output_path = f"{tmp_path}/{command}.parquet"
        assert (
            main([command, f"{tmp_path}/{input_table}.parquet", output_path, *options])
            == 0
        )
        return output_path

    return run_command


def test_cleaning_pipeline_produces_packed_sequences(spark, run, tmp_path):
    run("quality", "documents")
    run("near-dedup", "quality")
    run("substring-dedup", "near-dedup", "--size-column", "n_chars")
    clean_path = run(
        "decontaminate",
        "substring-dedup",
        "--benchmark",
        f"{tmp_path}/benchmark.parquet",
    )
    expected_texts = {
        doc_id: TEXTS[doc_id].removesuffix(PASSAGE) for doc_id in (1, 3, 4)
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert (
        collect_sorted(spark.read.parquet(clean_path), "doc_id", "text", "n_chars")
        == expected
    )

    tokenizer_args = [
        "--tokenizer",
        tokenizer_file("byte_bpe_50k.json"),
        "--end-id",
        "2",
    ]
    sequences_path = run("pack", "decontaminate", *tokenizer_args, "--tokens", "64")
    packed_rows = spark.read.parquet(sequences_path).collect()
    assert {doc_id for row in packed_rows for doc_id in row.doc_ids} == set(
        expected_texts
    )
    assert max(len(row.ids) for row in packed_rows) == 4 * 64


def test_labelling_commands_annotate_every_document(spark, run, tmp_path):
    def run_and_collect(column, command, *options):
        output_df = spark.read.parquet(run(command, "documents", *options))
        return [value for _, value in collect_sorted(output_df, "doc_id", column)]

    assert run_and_collect("kept", "quality", "--report") == [False] + [True] * 5
    assert run_and_collect("labels", "licenses") == [["mit"]] + [[]] * 5
    labelled_path = f"{tmp_path}/documents.parquet"
    model_path = tokenizer_file("piece_bpe_32k.model")
    assert (
        run_and_collect("lang_pred", "languages", "--labelled", labelled_path)
        == ["xx"] * 6
    )
    word_counts = [len(text.split()) for text in TEXTS]
    assert (
        run_and_collect("n_pre_tokens", "count-tokens", "--pieces", model_path)
        == word_counts
    )
    assert len(set(run_and_collect("shard", "shard", "--max-bytes", "3000"))) > 1


def test_extract_returns_archived_pages_matching_filter(spark, run):
    run("archive", "pages")
    records_df = spark.read.parquet(
        run("extract", "archive", "--where", "url like '%b.example%'")
    )
    assert collect_sorted(records_df, "page_id", "payload") == [(2, b"<p>b</p>")]


def test_existing_output_is_rejected_before_reading_input(spark, tmp_path, capsys):
    assert main(["licenses", f"{tmp_path}/absent", str(tmp_path)]) == 1
    assert "exists already" in capsys.readouterr().err
