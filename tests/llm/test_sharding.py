"""Tests for shard assignment, checked against a cumulative sum computed in Python."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq

from tests.llm.support import assert_extra_columns_preserved, documents
from tests.support import data_dir, read_table_rows, collect_sorted_tuples
from webevents.llm import queries
from webevents.llm.sharding import assign_shards, write_shards
from webevents.session import configured

ROW_SCHEMA = "kind string, doc_id long, bytes long"


def test_shards_are_contiguous_and_balanced_with_skewed_group(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (f"k{rng.randrange(150)}", doc_id, rng.randint(1, 60)) for doc_id in range(600)
    ]
    rows += [("k7", 7, 50)] * 300 + [
        (None, None, 900),
        ("k1", None, None),
        ("k1", -1, -5),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sharded_df = assign_shards(
            documents(spark, rows, ROW_SCHEMA),
            "bytes",
            ["kind", "doc_id"],
            7,
            group_keys=1,
        )
        write_shards(sharded_df, str(tmp_path / "shards"))
    sharded_rows = sharded_df.orderBy("shard", "slot").collect()
    assert [row[:2] for row in sharded_rows] == collect_sorted_tuples(
        documents(spark, rows, ROW_SCHEMA), "kind", "doc_id"
    )
    sizes = [max(row.bytes or 0, 0) for row in sharded_rows]
    assert [row.byte_offset for row in sharded_rows] == [0, *accumulate(sizes)][:-1]
    assert_extra_columns_preserved(sharded_rows)

    shard_sizes = Counter()
    shards_by_kind = defaultdict(set)
    for row, size in zip(sharded_rows, sizes):
        shard_sizes[row.shard] += size
        shards_by_kind[row.kind].add(row.shard)
    assert all(abs(shard_sizes[shard] - sum(sizes) / 7) <= 900 for shard in range(7))
    assert [kind for kind, shards in shards_by_kind.items() if len(shards) > 1] == [
        "k7"
    ]
    for shard, count in Counter(row.shard for row in sharded_rows).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(count))


def test_handles_empty_input_and_zero_size_rows(spark):
    assert (
        assign_shards(documents(spark, [], ROW_SCHEMA), "bytes", ["doc_id"], 3).count()
        == 0
    )
    zero_size_df = assign_shards(
        documents(spark, [("a", 1, 0), ("b", 2, None)], ROW_SCHEMA),
        "bytes",
        ["doc_id"],
        3,
    )
    assert collect_sorted_tuples(zero_size_df, "doc_id", "shard", "slot") == [
        (1, 0, 0),
        (2, 0, 1),
    ]


def test_shard_documents_preserves_content_and_balances_sizes(spark):
    result_df = queries.shard_documents(spark, data_dir("sf0.01"))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir("sf0.01"), "documents")
    }
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert collect_sorted_tuples(result_df, "doc_id", "size", "text_crc32") == expected
    shard_sizes = dict(result_df.groupBy("shard").sum("size").collect())
    assert all(
        abs(shard_sizes[shard] - sum(shard_sizes.values()) / 8)
        <= max(row[1] for row in expected)
        for shard in range(8)
    )
