"""Test that the built-in reports are exposed in the CLI and have the expected query plans."""

import re

import pytest
from pyspark.sql import functions as F

from cinefold.llm.__main__ import parser
from cinefold.llm.fingerprints import compare_versions
from cinefold.llm.line_blocks import LineLikeness, compute_line_simhashes
from cinefold.llm.lines import distinct_lines, extract_normalised_lines
from cinefold.llm.periodic_runs import collapse_runs
from cinefold.llm.personal_data import find_personal_data
from cinefold.llm.queries import REPORTS
from cinefold.llm.token_counts import count_tokens
from cinefold.llm.tokens import default_tokenizer_file
from tests.plans import explain_plan


@pytest.fixture
def docs(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_has_a_cli_command(report):
    assert parser.parse_args([report.__name__, "data", "result"]).report is report


def test_line_and_version_fingerprints_use_no_python_udfs(docs):
    distinct_df = distinct_lines(extract_normalised_lines(docs))
    lines_plan = explain_plan(
        compute_line_simhashes(distinct_df, LineLikeness()), "simple"
    )
    versions_plan = explain_plan(
        compare_versions(docs.withColumn("new", F.upper("text")), "new"), "simple"
    )
    assert not re.search("Python|Arrow|Pandas", lines_plan + versions_plan)
    assert lines_plan.count("regexp_extract_all") == lines_plan.count("Exchange") == 1
    assert "Exchange" not in versions_plan


@pytest.mark.parametrize(
    "operator",
    [
        find_personal_data,
        collapse_runs,
        lambda docs: count_tokens(docs, default_tokenizer_file()),
    ],
)
def test_row_wise_operators_use_one_udf_pass_without_shuffle_or_unused_columns(
    docs, operator
):
    plan = explain_plan(operator(docs), "simple")
    assert plan.count("ArrowEvalPython") == 1 and not re.search(
        "Exchange|source|lang", plan
    )
