"""Pseudonyms keep formats, link equal values and can be told apart.  All personal data here is made up."""

import re
from random import Random

from pyspark.sql import functions as F

from streamtally.llm.pseudonyms import ANY_FORMAT, FORMATS, permute_number, permute_text, pseudonym, pseudonymise

CARD, PHONE, ADDRESS, MAIL, DAY = "4041894974608795", "+1 (511) 555-6887", "42.144.35.254", "that.42@mail8.example.com", "2024-02-29"


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def rewritten(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_note", F.lit("x"))
    return [(r.text, r.n_pseudonyms) for r in pseudonymise(docs, key).orderBy("doc_id").collect()]


def test_formats_are_kept_and_values_linked(spark):
    text = f"a {CARD} b {PHONE}, c {ADDRESS}. d {MAIL} e {DAY} f 29.02.2024 g"
    (one, n), (two, _), (other, _) = *rewritten(spark, [text, text[::1]]), rewritten(spark, [text], "other")[0]
    assert one == two != other and n == 6
    m = re.fullmatch(r"a (\d{16}) b \+1 \((\d{3})\) (\d{3}-\d{4}), c ([\d.]+)\. d ([a-z]{4}\.\d\d)@mail8.example.com e (\d{4})-(\d\d)-(\d\d) f (\d\d)\.(\d\d)\.(\d{4}) g", one)
    assert m and luhn(m[1]) and m[1] != CARD and all(int(x) < 256 for x in m[4].split("."))
    assert (m[6], m[7], m[8]) == (m[11], m[10], m[9]) != ("2024", "02", "29")


def test_invalid_values_and_odd_texts_stay(spark):
    same = [None, "", "no numbers", "4041894974608796", "2023-02-29", "999.1.1.1", "1.2.3.4.5", "12345", "x" * 100_000]
    assert rewritten(spark, same) == [(t, 0) for t in same]
    assert rewritten(spark, [CARD])[0][0] != CARD and rewritten(spark, [f"{MAIL} {MAIL}"])[0][1] == 2


def test_long_texts_without_spaces_take_linear_time(spark):
    same = ["x" * 1_000_000, "x." * 500_000, "1234 " * 200_000, "1." * 500_000]
    assert rewritten(spark, same) == [(t, 0) for t in same]
    (new, n), (two, m) = rewritten(spark, ["x" * 1_000_000 + f" {MAIL}" + ".com" * 50_000, f"{MAIL}_{MAIL} .{MAIL}"])
    assert n == 1 and "that.42" not in new and m == 3 and "that.42" not in two


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, MAIL, "a", "b", "c", "d")], "doc_id long, text string, _found string, _new string, found_0 string, n_pseudonyms string")
    row = pseudonymise(docs, "k").first()
    assert (row._found, row._new, row.found_0, row.n_pseudonyms) == ("a", "b", "c", 1)
    assert pseudonymise(docs.limit(0), "k").count() == 0


def test_cards_next_to_other_numbers(spark):
    plain, spaced, short = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005"
    texts = [f"{plain} 12/27", f"{spaced} 123", f"order 12 {plain}", f"1234 {spaced}", f"{spaced} {short}", f"{short} 1234"]
    for text, (new, n) in zip(texts, rewritten(spark, texts)):
        assert n and len(new) == len(text) and not any(card in new for card in (plain, spaced, short))
    assert [new[-6:] for new, _ in rewritten(spark, texts[:1])] == [" 12/27"]


def test_phone_layouts(spark):
    phones = ["(555) 123-4567", "+1-555-123-4567", "555.123.4567", "+44 20 7946 0958", "+442079460958", "+49 (0)30 1234567", "1-555-123-4567", "+15551234567", "555 123 4567"]
    for phone, (new, n) in zip(phones, rewritten(spark, [f"call {p}, please" for p in phones])):
        assert n == 1 and phone not in new and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", f"call {phone}, please")
    assert rewritten(spark, ["+12 34", "12-555-123-4567-8"]) == [("+12 34", 0), ("12-555-123-4567-8", 0)]


def test_networks_are_permutations(spark):
    numbers = spark.range(189 * 7).select(permute_number(F.col("id"), "k", 189, 7).alias("x")).distinct()
    assert [r.x for r in numbers.orderBy("x").collect()] == list(range(189 * 7))
    texts = spark.range(1000).select(permute_text(F.format_string("%03d-", "id"), "k").alias("x")).distinct()
    assert [r.x for r in texts.orderBy("x").collect()] == [f"{i:03d}-" for i in range(1000)]


def test_formats_are_found_wherever_they_begin(spark):
    random = Random(7)
    parts = [CARD, PHONE, ADDRESS, MAIL, DAY, "(511) 555-6887", "+15115556887", "4041 8949 7460 8795", "AKIA" + "Q7" * 8, "0a" * 16, "password=x1", "a", "é", "f", "1", "+", "(", "-", ".", "_", " ", "\n"]
    texts = ["".join(random.choices(parts, k=random.randrange(1, 9))) for _ in range(3000)] + ["", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (ANY_FORMAT, "|".join(f"(?:{p})" for p in FORMATS.values()))]
    assert docs.where(~found[0].eqNullSafe(found[1])).count() == 0 < docs.where(F.size(found[0]) > 1).count()


def test_each_value_is_permuted_once(spark):
    values = spark.createDataFrame([(ADDRESS,)], "value string")
    plan = values.select(pseudonym(F.col("value"), "k").alias("new"))._jdf.queryExecution().analyzed().toString()
    # A network each for mail names, addresses, phones and cards, three kinds of keys and three ways to write dates, and the loop over cards.
    assert plan.count("aggregate(") == 11
