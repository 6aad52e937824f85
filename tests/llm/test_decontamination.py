"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from bonebed.llm.decontamination import mark_contamination
from bonebed.llm.templates import NAME, NUMBER, UNIT, WORD, tokenize_texts
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

QUESTION = "{0} buys {1} {2} of rice and gives {3} {2} to {4}. How much rice does {5} still have at home?"
SHORT = "name the longest river of them all"
CHINESE = "一个水池有两根进水管和一根出水管需要多久注满"
ITEMS = [
    *[(1, QUESTION.format("Tom", 12, "kg", 5, "Mary", "Tom"))] * 2,
    (2, SHORT),
    (3, "yes or no"),
    (4, None),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (None, CHINESE),
]

CASES = {
    f"Some words first. {ITEMS[0][1]} And more.": ("verbatim", [1]),
    ITEMS[0][1].upper().replace(" ", " \n| "): ("verbatim", [1]),
    QUESTION.format("Zoë", "1,250.5", "pounds", "three", "Ali", "Zoë"): (
        "reparameterised",
        [1],
    ),
    QUESTION.format("Zoë", 7, "kg", 3, "Ali", "Carl"): (None, []),
    QUESTION.format("Ali", 7, "kg", 3, "Ali", "Ali"): (None, []),
    "How much rice does Tom still have at home?": (None, []),
    f"Now, {SHORT}! {ITEMS[0][1]}": ("verbatim", [1, 2]),
    "name the longest": (None, []),
    "river of them all": (None, []),
    "They asked yes or no, and we said yes.": (None, []),
    "21 22 23 24 25 26 27 28 29 30 31 32 33 34": (None, []),
    f"请问{CHINESE}呢": ("verbatim", []),
}


def test_items_match_only_with_consistent_slot_values(spark, as_if_large):
    rows = [*enumerate(CASES), *edge_case_rows()]
    docs = with_clashing_columns(documents(spark, rows), "match")
    marked = mark_contamination(
        docs, spark.createDataFrame(ITEMS, "item_id long, text string")
    ).collect()
    assert len(marked) == len(rows)
    for row in marked:
        assert (row.match, row.item_ids) == CASES.get(row.text, (None, [])), row.text
        assert row.contaminated == (row.match is not None) == (row.matched_tokens > 0)
    assert_clashing_columns_kept(marked)


def test_tokenizer_classifies_tokens():
    tokens = tokenize_texts(["The fee: $3.50, or 5% of 20km", "", "for Émile."])
    assert tokens.kind.tolist() == [
        WORD,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NAME,
    ]
    assert tokens.text_no.tolist() == [0] * 10 + [2, 2] and tokens.position[-1] == 1


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert mark_contamination(documents(spark, []), benchmark).count() == 0
    assert (
        not mark_contamination(documents(spark, [(1, SHORT)]), benchmark.limit(0))
        .first()
        .contaminated
    )
