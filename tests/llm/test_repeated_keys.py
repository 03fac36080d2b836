"""Test that duplicate keys are found regardless of which other keys share their partition."""

from faretide.llm.repeated_keys import find_repeated_entries
from tests.helpers import assert_rows_equal


def test_finds_duplicate_keys_despite_high_bit_collisions(spark):
    keys = [(high_bits << 24) + 1 for high_bits in range(-10, 10)]
    # One key per document. In the first partition, each key comes after a different key with the
    # same high 40 bits. The second partition holds each key's only duplicate, plus unique keys.
    first_partition = [key - 1 for key in keys] + keys
    second_partition = keys + [high_bits << 24 for high_bits in range(100, 120)]
    rows = [(n, str(key)) for n, key in enumerate(first_partition + second_partition)]
    docs = spark.sparkContext.parallelize(rows, 2).toDF("doc_id long, text string")

    def extract_keys(block):
        return {
            "key": block["text"].cast("int64").to_numpy(),
            "doc_id": block["doc_id"].to_numpy(),
        }

    duplicates = find_repeated_entries(docs, extract_keys, [], len(rows))
    expected = [
        (key, doc_id, 2, n) for n, key in enumerate(keys, 20) for doc_id in (n, n + 20)
    ]
    assert_rows_equal(
        duplicates.select("key", "doc_id", "holders", "first_doc"), expected
    )
