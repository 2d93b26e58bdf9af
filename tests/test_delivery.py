"""Tests for bulk requests: batch size, retries and handling of rejected documents."""

import io
import json
import urllib.request
from collections import Counter

import pytest

from cinefold.plans.documents.jobs import bulk_delivery
from cinefold.specs import load_spec
from cinefold.storage.store import open_store
from tests.compare import assert_same_rows, query_rows


@pytest.fixture
def documents(spark):
    return spark.range(450, numPartitions=1).selectExpr(
        "'movies' index_name", "string(id) doc_id", "'{}' body"
    )


def test_dry_run_reports_every_document_once(spark, large_sample_dir, tmp_path):
    receipts_df = bulk_delivery(spark, large_sample_dir, str(tmp_path))
    assert_same_rows(
        receipts_df.drop("request"),
        query_rows(large_sample_dir, load_spec("dry_run_receipts")),
    )
    batch_sizes = Counter(
        (row.request, row.index_name) for row in receipts_df.collect()
    )
    assert max(batch_sizes.values()) == 200 and len(
        {request_id for request_id, _ in batch_sizes}
    ) == len(batch_sizes)
    rejected = open_store(spark, str(tmp_path)).read("rejected").collect()
    assert rejected and all(
        len(row.body.encode()) == row.body_bytes for row in rejected
    )


def make_flaky_receiver(succeed_on_attempt: int):
    def receiver(request):
        if request.attempt < succeed_on_attempt:
            raise ConnectionError("down")
        return [True] * len(request.documents)

    return receiver


def mock_response(monkeypatch, *items) -> list:
    """Patch `urlopen` with a synthetic bulk response and return the list that records requests."""
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(json.dumps({"items": items}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return sent_requests
