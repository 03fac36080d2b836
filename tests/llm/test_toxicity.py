"""Tests for obfuscated term matching and lexicon fitting. The insults are synthetic test data."""

import random

import pytest

from faretide.llm.toxicity import Lexicon, LexiconMatcher, fit_lexicon, score_toxicity
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_prose,
    words,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "loser": 0.5, "trash": 0.5, "stupid*": 0.4, "stupid cow": 0.9}
)
LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "ídíöt",
        "id\u200biot",
        "id!ot",
        "10s3r",
        "$tupidity",
        "tr@$h",
    ],
)
def test_matches_obfuscated_terms(text):
    assert LexiconMatcher(LEXICON).measure(f"what an {text}, really")[:2] == (4, 1)


@pytest.mark.parametrize(
    "text", ["come closer", "idiotypes", "the Trash  can", "idiot-proof", "!diot"]
)
def test_ignores_benign_usage(text):
    assert LexiconMatcher(LEXICON).measure(text)[1] == 0


def test_weights_are_summed_and_normalized_by_length():
    measure = LexiconMatcher(LEXICON).measure
    assert measure("trash trash can stupid cow idiot idiot") == (
        7,
        4,
        pytest.approx(3.4 / 17),
    )
    assert measure("idiot " + generate_prose(0, 989))[2] == pytest.approx(1 / 1000)


def test_fitted_lexicon_generalizes_to_unlabelled_documents(spark):
    rng = random.Random(0)
    insults = ["zorgle", "qwyxit", "fluzz", "grokhead"]
    texts = {n: words(n, rng.randint(20, 300)) for n in range(600)}
    for n in range(0, 600, 8):
        texts[n] += rng.choices(insults, k=2 + len(texts[n]) // 50)
    texts |= {1000 + 8 * n: ["harmless", "fluzz", "zorgle", str(n)] for n in range(6)}
    labels = [(n, int(n % 8 == 0)) for n in texts if n % 3] + [
        (3, None),
        (None, 1),
        (6, 0),
        (6, 1),
    ]
    docs_df = make_docs_df(spark, [(n, " ".join(text)) for n, text in texts.items()])

    lexicon = fit_lexicon(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    scores = collect_by_doc_id(score_toxicity(docs_df, lexicon), "score")
    assert {n for n in scores if scores[n] >= 0.5} == {n for n in texts if n % 8 == 0}
    assert set(insults) <= set(lexicon.weights) and "harmless" not in lexicon.weights


def test_near_duplicate_toxic_documents_do_not_add_benign_terms(spark):
    texts = [generate_prose(n, 60) + " zorgle" * (n % 10 == 0) for n in range(200)]
    texts += [f"{n} weather {generate_prose(999, 80)} zorgle" for n in range(100)]
    labels_df = make_df(
        spark,
        [(n, int("zorgle" in text)) for n, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    terms = fit_lexicon(make_docs_df(spark, enumerate(texts)), labels_df).weights
    assert terms and all(term.startswith("zorg") for term in terms)


def test_learns_rare_term_among_many_frequent_candidates(spark):
    rng = random.Random(0)
    # Synthetic vocabulary. The common words and their stems yield about 120,000 candidate terms.
    vocabulary = [
        "".join(rng.choices("abcdefghijkmnopqrstuvwxy", k=9)) for _ in range(25_000)
    ]
    common = vocabulary[:20_000]
    benign = vocabulary[20_000:]
    toxic_texts = [rng.sample(common, len(common)) for _ in range(3)]
    toxic_texts += [[*rng.sample(benign, 20), "zorgle"] for _ in range(2)]
    texts = toxic_texts + [rng.sample(benign, 3000) for _ in range(100)]
    labels_df = make_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    terms = set(
        fit_lexicon(
            make_docs_df(spark, enumerate(map(" ".join, texts))), labels_df
        ).weights
    )
    assert len({"zorgle", *common} - terms) == 0
    assert terms.isdisjoint(benign)


def test_scores_all_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "idiot"), (50, "loser"), (50, "loser")]
    scored_df = score_toxicity(
        make_docs_df(spark, [*rows, (60, generate_prose(0, 200_000) + " idiot")]),
        LEXICON,
    )
    expected = [(n, 0, False) for n in range(len(EDGE_CASE_TEXTS))]
    expected += [(None, 1, True), (50, 1, True), (50, 1, True), (60, 1, False)]
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "n_hits", "score >= 0.5"), expected
    )


def test_learns_no_terms_without_both_classes(spark):
    docs_df = make_docs_df(spark, [(n, "zorgle") for n in range(5)])
    lexicon = fit_lexicon(
        docs_df, make_df(spark, [(n, 1) for n in range(5)], LABELS_SCHEMA)
    )
    assert set(
        collect_by_doc_id(score_toxicity(docs_df, lexicon), "score").values()
    ) == {0}
    assert (
        fit_lexicon(make_docs_df(spark, []), make_df(spark, [], LABELS_SCHEMA), LEXICON)
        == LEXICON
    )
    assert score_toxicity(make_docs_df(spark, []), LEXICON).count() == 0
