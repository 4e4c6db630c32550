"""Tests for partitioning documents across token shards."""

import pyarrow.parquet as pq
import pytest

from lastleg.llm.queries import load_packing_tokenization
from lastleg.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import documents


@pytest.mark.parametrize("n_shards", [1, 4])
def test_shards_are_balanced_and_ordered_with_skewed_ids(
    spark, tmp_path, configure, n_shards
):
    configure("spark.sql.shuffle.partitions", n_shards)
    doc_ids = [
        -(2**63),
        *range(600),
        *(2**60 + 100 * step for step in range(598)),
        2**63 - 1,
    ]
    write_token_files(
        documents(spark, [(doc_id, "") for doc_id in doc_ids]),
        load_packing_tokenization(),
        str(tmp_path),
    )
    assert dict(
        read_token_files(spark, str(tmp_path)).select("start", "doc_id").collect()
    ) == dict(enumerate(doc_ids))
    shard_sizes = pq.read_table(tmp_path / "manifest")["n_documents"].to_pylist()
    assert (
        len(shard_sizes) == n_shards
        and max(shard_sizes) < 1.3 * len(doc_ids) / n_shards
    )
