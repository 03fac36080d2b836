"""Test that deduplication by document ID is deterministic regardless of partitioning."""

from faretide.llm import documents
from faretide.llm.documents import join_by_id, deduplicate_by_id
from faretide.scratch import materialize
from faretide.session import setting
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import CONFLICTING_COLUMNS, make_docs_df


def test_deduplicate_keeps_max_text_without_shuffling_unique_rows(spark, capsys):
    expected = [(1, "b"), (2, None), (3, "c"), (None, "d"), (None, "d")]
    docs = materialize(
        make_docs_df(spark, [*expected, (1, "a"), (1, None), (1, "b"), (2, None)])
    )
    deduplicated = deduplicate_by_id(docs)
    deduplicated.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(
        deduplicated, [(*row, *"x" * len(CONFLICTING_COLUMNS)) for row in expected]
    )


def test_deduplicate_breaks_ties_independently_of_row_order(spark):
    rows = [(1, "same", source) for source in (None, *"abcdef")]
    schema = "doc_id long, text string, source string"
    baseline = deduplicate_by_id(make_df(spark, rows, schema).coalesce(1)).collect()
    assert len(baseline) == 1
    assert (
        deduplicate_by_id(make_df(spark, rows[::-1], schema).coalesce(1)).collect()
        == baseline
    )


def test_join_falls_back_to_shuffle_above_broadcast_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(documents, "MAX_BROADCAST_ITEMS", 1)
    docs = make_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], "doc_id long, text string"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        unmatched = join_by_id(
            docs, make_df(spark, [(1,), (2,)], "doc_id long"), "anti"
        )
        unmatched.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert_rows_equal(unmatched, [(3, "c"), (None, "d")])
