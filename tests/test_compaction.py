"""Tests that keyed table compaction cost scales with batch size rather than table history."""

import random

from linkloom.sinks.keyed_table import KeyedTable
from tests.support import assert_same_rows


def test_large_layer_is_compacted_only_when_changes_exceed_its_size(spark, out):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, out, "id bigint, text string", ["id"], "id % 2", compact_after=3
        )

    def generate_batch(size: int):
        return spark.range(size).selectExpr(
            "id", f"sha2(string(id + {size}), 256) AS text"
        )

    table, rng = open_table(), random.Random(1)
    table.upsert(generate_batch(4000), "history")
    base_files, expected = set(table.read().inputFiles()), dict(
        generate_batch(4000).collect()
    )
    for batch_id in range(7):
        changes = {
            key: rng.choice([None, f"v{batch_id}"]) for key in rng.sample(range(12), 3)
        }
        changes_df = spark.createDataFrame(changes.items(), "id bigint, text string")
        table.upsert(changes_df, str(batch_id), remove_if="text IS NULL")
        expected |= changes
    current_df = open_table().read()
    assert_same_rows(
        current_df, [row for row in expected.items() if row[1] is not None]
    )
    assert base_files <= set(current_df.inputFiles())
    assert len({file.rpartition("/")[0] for file in current_df.inputFiles()}) <= 2 * 3

    for size in (5000, 5001, 5002):
        table.upsert(generate_batch(size), f"reload {size}")
    assert base_files.isdisjoint(open_table().read().inputFiles())
    assert_same_rows(
        open_table().read(), [tuple(row) for row in generate_batch(5002).collect()]
    )
