"""Column helpers on small hand-built rows, including the odd cases the data can hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelframe.functions import decades, lists, text


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def apply(spark, values, fn, type_name="string"):
    df = one_column(spark, values, type_name)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_decade_labels_follow_both_rules(spark):
    years = [None, -5, 1850, 1900, 1908, 1909, 1999, 2000, 2019, 2028, 2029, 2030]
    got_default = apply(spark, years, lambda c: decades.decade_label(c, 2024), "int")
    got_closed = apply(spark, years, lambda c: decades.decade_label_right_closed(c, 2024), "int")
    assert got_default == [None, "before 0", "<1900", "1900-1909", "1900-1909", "1910-1919",
                           "2000-2009", "2000-2009", ">2020", ">2020", "2029+", "2029+"]
    assert got_closed == [None, None, "<1900", "<1900", "1900-1909", "1900-1909",
                          "1990-1999", "2000-2009", "2010-2019", ">2020", ">2020", None]


def test_last_decade_start_is_strictly_below_the_year():
    assert decades.last_decade_start(2024) == 2020
    assert decades.last_decade_start(2020) == 2010
    assert decades.last_decade_start(2021) == 2020


def test_repair_encoding_only_touches_misread_text(spark):
    # Made-up titles: one damaged by a Latin-1 read of UTF-8 bytes, the others already right.
    values = ["AmÃ©lie", "Amélie", "東京", None, "plain", "CafÃ"]
    assert apply(spark, values, text.repair_mojibake) == ["Amélie", "Amélie", "東京", None, "plain", "CafÃ"]


def test_latin1_test(spark):
    assert apply(spark, ["Amélie", "Un cœur", "", None], text.is_latin1) == [True, False, True, None]


def test_fold_accents_is_full_compatibility_decomposition(spark):
    values = ["Amélie", "ﬁlm", "œuvre", "Ørsted", "x²", "…", None, "plain"]
    assert apply(spark, values, text.fold_accents) == [
        "Amelie", "film", "œuvre", "Ørsted", "x2", "...", None, "plain"]


def test_squash_keeps_commas_and_periods(spark):
    assert apply(spark, ["Samuel L. Jackson, Jean-Luc Roy", "L'Été: Un"], text.squash) == [
        "samuell.jackson,jeanlucroy", "létéun"]


def test_terms_are_runs_of_two_or_more_word_characters(spark):
    got = apply(spark, ["samuell.jackson,jeanlucroy", "a b_c d2 ø東京", ""], text.terms)
    assert got == [["samuell", "jackson", "jeanlucroy"], ["b_c", "d2", "ø東京"], []]


def test_list_literals_parse_both_quote_styles_none_and_escapes(spark):
    values = ["['Drama', \"L'Atelier X\"]", "[None, 'US']", "[]", "['Cuïz\\xe9 Productions']",
              "['L\\'Atelier']", "['Come", None, "not a list"]
    got = apply(spark, values, lists.parse_list_literal)
    assert got == [["Drama", "L'Atelier X"], [None, "US"], [], ["Cuïzé Productions"],
                   ["L'Atelier"], [], None, []]


def test_strip_and_split(spark):
    values = ["['A B', \"C\"]", "", None]
    assert apply(spark, values, text.strip_and_split) == [["AB", "C"], [""], None]
    assert apply(spark, values, lambda c: text.strip_and_split(c, keep_spaces=True)) == [
        ["A B", " C"], [""], None]


def test_comma_split_does_not_trim(spark):
    assert apply(spark, ["a, b,c", ""], lists.split_commas) == [["a", " b", "c"], [""]]


def test_list_literal_parse_equals_python_for_written_lists(spark):
    import ast
    import random
    rng = random.Random(3)
    alphabet = "aéZ '\"\\\n\t,[]\x07\x7f\xe9œ東😀​\x00"
    lists_ = []
    for _ in range(300):
        items = [None if rng.random() < 0.1 else "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
                 for _ in range(rng.randint(0, 4))]
        lists_.append(str(items))
    got = apply(spark, lists_, lists.parse_list_literal)
    assert got == [ast.literal_eval(t) for t in lists_]


def test_list_literal_escapes_python_rejects_give_empty_lists(spark):
    # Made-up malformed literals: truncated hex escapes, a lone surrogate, a named escape.
    values = ["['a\\x4']", "['\\ud800']", "['\\N{BULLET}']", "['\\U00110000']", "['ok\\q', '\\101']"]
    assert apply(spark, values, lists.parse_list_literal) == [[], [], [], [], ["ok\\q", "A"]]


def test_id_lists_round_trip_through_json(spark):
    df = spark.createDataFrame([([1, 2, 30000000000],), ([],), (None,)], "ids array<bigint>")
    back = df.select(lists.json_to_ids(lists.ids_to_json(F.col("ids"))).alias("ids"))
    assert [r.ids for r in back.collect()] == [[1, 2, 30000000000], [], None]
    assert df.select(lists.ids_to_json(F.col("ids"))).first()[0] == "[1,2,30000000000]"


def _label_default(y, as_of):
    s = max(1900, 1900 + 10 * ((as_of - 1 - 1900) // 10))
    if y < 0:
        return "before 0"
    if y < 1900:
        return "<1900"
    if y < 1909:
        return "1900-1909"
    if y >= s + 9:
        return f"{s + 9}+"
    d = 10 * ((y + 1) // 10)
    return f">{s}" if d == s else f"{d}-{d + 9}"


def _label_right_closed(y, as_of):
    s = max(1900, 1900 + 10 * ((as_of - 1 - 1900) // 10))
    if 0 < y <= 1900:
        return "<1900"
    if 1900 < y <= s + 9:
        d = 10 * (y // 10)
        return f">{s}" if d == s else f"{d}-{d + 9}"
    return None


def test_decade_labels_equal_the_rule_for_every_year(spark):
    years = list(range(-12, 2100))
    for as_of in (1901, 1950, 2020, 2024, 2027, 2031):
        df = one_column(spark, years, "int").select(
            "v", decades.decade_label(F.col("v"), as_of).alias("d"),
            decades.decade_label_right_closed(F.col("v"), as_of).alias("r"))
        got = {r.v: (r.d, r.r) for r in df.collect()}
        assert got == {y: (_label_default(y, as_of), _label_right_closed(y, as_of)) for y in years}


def test_repair_equals_a_latin1_round_trip_on_generated_text(spark):
    import random
    rng = random.Random(5)
    alphabet = "abcAZ éèœø東京€ÃÂ©­\x80"
    originals = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(300)]
    # Made-up damage: half of the texts are UTF-8 bytes read back as Latin-1.
    damaged = [o.encode("utf-8").decode("latin-1") if i % 2 else o for i, o in enumerate(originals)]

    def expected(t):
        try:
            fixed = t.encode("latin-1").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            return t
        return fixed

    assert apply(spark, damaged, text.repair_mojibake) == [expected(t) for t in damaged]


def test_squash_and_split_equal_python_on_generated_text(spark):
    import random
    rng = random.Random(9)
    alphabet = "aB -':,.[]'\"Éœ"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(200)]

    def squash_py(s):
        for ch in " -':":
            s = s.replace(ch, "")
        return s.lower()

    def split_py(s, keep_spaces):
        for ch in "[]'\"" + ("" if keep_spaces else " "):
            s = s.replace(ch, "")
        return s.split(",")

    assert apply(spark, values, text.squash) == [squash_py(v) for v in values]
    assert apply(spark, values, text.strip_and_split) == [split_py(v, False) for v in values]
    assert apply(spark, values, lambda c: text.strip_and_split(c, True)) == [split_py(v, True) for v in values]
