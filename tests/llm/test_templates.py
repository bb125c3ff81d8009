"""Benchmark questions are found with other numbers, names and units, and nothing else is.  Questions are made up."""

import pyarrow as pa

from streamtally.llm.templates import benchmark_matches, template

ITEM = "Yesterday Anna bought 12 apples for 3.50 euros and then Anna ate 12 of them before noon"


def found(spark, texts, items=(ITEM,)):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items, start=7)), "item_id long, text string")
    return {r.doc_id: r.item_ids for r in benchmark_matches(docs, benchmark).collect()}


def test_changed_slots_match_if_they_are_consistent(spark):
    other = ITEM.replace("Anna", "Boris").replace("12", "40").replace("3.50", "1,200").replace("euros", "dollars")
    texts = [ITEM, f"some text before. {other} and after", ITEM.lower().replace("apples", "pears"), "nothing of it here at all, just some other words", None, "", ITEM[:20]]
    assert found(spark, texts) == {0: [7], 1: [7]}
    repeated = "we gave Anna books because Anna asked us"
    assert set(found(spark, [repeated.replace("Anna", "Boris"), repeated.replace("Anna", "Boris", 1)], [repeated])) == {0}


def test_names_that_begin_a_sentence(spark):
    left = "Anna has 12 apples. Anna eats 5 of them. How many apples does Anna have left?"
    sold = "Natalia sold 48 clips in April. Natalia sold half as many clips in May. How many clips were sold in both months?"
    texts = [
        left.replace("Anna", "Boris").replace("12", "31"),
        sold.replace("Natalia", "Boris").replace("48", "31"),
        "First, " + left.replace("Anna", "Boris"),
        "Boris has 12 pears. Clara buys 5 of those. How many people does Anna know here?",
        "How many of them were sold in April? Nobody has 48 of these, and few have 5.",
    ]
    assert found(spark, texts, [left, sold]) == {0: [7], 1: [8], 2: [7]}


def test_a_common_turn_of_phrase_is_no_match(spark):
    item = "Read this: the poet John Smith was born in London in 1950. Which of the prizes that he won later in life did he give back, and what reason did he state?"
    other = "Yesterday we heard that the poet Mary Jones was born in Paris in 1920 and never left"
    assert found(spark, [other, item, item.replace("John Smith", "Mary Jones").replace("prizes", "many prizes")], [item]) == {1: [7], 2: [7]}


def test_short_items_odd_rows_and_empty_tables(spark):
    items = ["red cats like warm milk", "of the", None, "", ITEM, ITEM]
    assert found(spark, ["Red cats like warm milk", "red cats like cold milk", "of the", f"{ITEM} {ITEM}"], items) == {0: [7], 3: [11, 12]}
    docs = spark.createDataFrame([(None, ITEM), (1, ITEM), (1, ITEM)], "doc_id long, text string")
    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    assert [r.doc_id for r in benchmark_matches(docs, benchmark).collect()] == [1]
    assert benchmark_matches(docs.limit(0), benchmark).count() == benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_numbers_units_and_names_become_placeholders():
    tokens, slots, at, first = template(pa.array(["Then Ada ran 3.5 km.", "Then Bob ran 12:30 mi!", "then. Ada ran", None]))
    assert at.tolist() == [0, 5, 10, 13, 13]
    assert (tokens[:5] == tokens[5:10]).all() and (slots[[1, 3, 4]] != slots[[6, 8, 9]]).all()
    assert slots[11] == 0 and tokens[11] != tokens[1]
    assert first.nonzero()[0].tolist() == [0, 5, 11] and first[11] == tokens[11]
