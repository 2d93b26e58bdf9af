"""Test that each corpus pipeline stage removes only the content it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinefold.storage.scratch import materialize
from tests.llm.corpora import make_edge_case_rows, documents, edited, generate_text

BENCHMARK_ITEM = generate_text(900, 30)
FOOTER = "The same footer on every page."


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, data_dir):
    rows = [(n, f"{generate_text(n, 80)}\n{FOOTER}") for n in range(20)]
    rows += [(20, "123 456"), (21, rows[0][1]), (22, generate_text(22, 80))]
    # A copy with different line breaks is missed by line deduplication but caught by shingling.
    rows += [
        (23, generate_text(22, 80).replace("e ", "e\n")),
        (24, f"{generate_text(24, 40)} {BENCHMARK_ITEM}"),
    ]
    rows += make_edge_case_rows()
    docs = documents(
        spark, rows, lang=["en" if n % 5 else None for n in range(len(rows))]
    )
    docs = docs.withColumn("n_chars", F.lit(None).cast("long"))
    expected_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(
            {
                n
                for [n] in input_df.select("doc_id")
                .exceptAll(docs[["doc_id"]])
                .collect()
            }
        )
    assert dropped_ids == [
        {20, 1001, 1002, 1003, None},
        {21, None},
        {23, 1005, 1012},
        {24},
    ]
    assert [row.doc_id for row in docs.collect() if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter("piece = 0")
    assert sorted(pieces.select("doc_id").collect()) == sorted(
        docs.select("doc_id").collect()
    )


def test_near_duplicate_with_same_line_breaks_is_dropped_entirely(spark, data_dir):
    lines = [generate_text(n, 3 if n % 4 else 60) for n in range(12)]
    near_duplicate = [
        edited(line, 1) if n in (0, 1, 6) else line for n, line in enumerate(lines)
    ]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(near_duplicate)),
        (3, f"{generate_text(30, 40)}\n{lines[0]}"),
    ]
    documents(spark, rows, lang=["en"] * 3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        1,
        3,
    }


def test_empty_input(spark, data_dir):
    documents(spark, [], lang=[]).write.parquet(f"{data_dir}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
