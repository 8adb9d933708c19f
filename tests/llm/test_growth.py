"""Check that work and memory scale at most linearly with corpus size. All texts are synthetic."""

import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from slumpcast.llm import batches, suffix_dedup
from slumpcast.llm.simhash import drop_near_duplicates
from slumpcast.llm.suffix_sort import LEADING_BYTES
from tests.llm.corpora import documents, generate_text
from tests.support import get_physical_plan, collect_sorted


@pytest.mark.parametrize(("splitters", "straddles"), [(1, False), (2, True)])
def test_suffix_spans_buckets_only_if_it_fills_a_bucket(splitters, straddles):
    text = generate_text("suffix", 40).encode()[:LEADING_BYTES]
    batch = pa.record_batch({"id_hash": [1], "content_hash": [2], "text": [text]})
    splitters_broadcast = SimpleNamespace(value=np.array([text] * splitters))
    partitioned = pa.Table.from_batches(
        suffix_dedup._partition_runs([batch], splitters_broadcast, LEADING_BYTES)
    )
    runs = np.frombuffer(
        b"".join(partitioned["runs"].drop_null().to_pylist()), suffix_dedup._RUN_DTYPE
    )
    assert runs["straddles"].tolist() == [straddles]


def test_drop_near_duplicates_does_not_shuffle_text(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = drop_near_duplicates(
        documents(spark, [generate_text(n % 3, 60) for n in range(5)])
    )
    assert not re.search(r"\bExchange ", get_physical_plan(deduped_df))
    assert collect_sorted(deduped_df, "text") == sorted(
        (generate_text(n, 60),) for n in range(3)
    )


def test_workers_release_unused_memory_after_each_block(monkeypatch):
    batch = pa.record_batch({"text": [b"abcd"] * 3})
    release_calls = []
    pool = SimpleNamespace(release_unused=lambda: release_calls.append(True))
    monkeypatch.setattr(batches, "BLOCK_BYTES", 4)
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert len(list(batches.iter_blocks([batch]))) == len(release_calls) == 3
