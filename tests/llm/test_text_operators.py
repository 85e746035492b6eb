"""Operators on single texts, against plain models and on odd rows made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from vigilo.llm import benchmark_tiles, language, page_text, personal_data, secret_formats

SCHEMA = "doc_id long, text string, found string"


def _docs(spark, texts):
    """Rows with an extra column whose name an operator could use itself."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], SCHEMA)


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text) if valid(m[0])]


def test_personal_data_equals_plain_search(spark):
    # Made-up addresses and numbers, many of them malformed on purpose.
    texts = ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8", "0001.002.3.4 999.1.1.1", "é\U0001F600 4111 1111 1111 1111 card",
             "+1 (555) 555-5555 then +1", "9" * 5000, "a" * 3000, "a." * 1000 + "@", "1.1.1.1 " * 300, None, "",
             "\x01 a@b.co \x01", "a@@b.c a@b.c@d.e", "1 2 3 4 5 6 7 8 9 0 1 2 3 4", "+1-2-3-4-5-6-7-8-9-+12345678901"]
    found = personal_data.find_personal_data(_docs(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] in personal_data.ALWAYS]
        assert spans == _plain_spans(texts[row["doc_id"]] or "")


def test_checksums_and_context_decide_on_further_kinds(spark):
    texts = ["GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33", "123-45-6789", "my SSN is 123-45-6789"]
    found = personal_data.find_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [[s["kind"] for s in row["spans"]] for row in found] == [["iban"], [], [], ["ssn"]]


def test_secrets_follow_rules_and_learned_formats(spark):
    # Made-up credentials; the keys of shape XK-dddd... occur both labelled and bare.
    keys = [f"XK-{(i * 7919) % 10**12:012d}-{(i * 104729) % 10**12:012d}" for i in range(1, 60)]
    texts = [f"token = {k} end" for k in keys[:50]] + [f"see {keys[55]} here", "averyverylongwordwithoutdigits x1",
                                                       "PassWord: 'abcdefgh'", "token=short", None, ""]
    rows = secret_formats.find_secrets(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [s["kind"] for row in rows[:50] for s in row["secrets"]] == ["assign"] * 50
    assert [(s["kind"], s["value"]) for s in rows[50]["secrets"]] == [("format", keys[55])]
    assert [[s["kind"] for s in row["secrets"]] for row in rows[51:]] == [[], ["assign"], [], [], []]
    span = rows[52]["secrets"][0]
    assert texts[52][span["start"]:span["end"]] == "PassWord: 'abcdefgh"


def test_format_prefers_its_own_values():
    # Made-up keys of two shapes.
    letters = "0123456789abcdef"
    learned = secret_formats.SecretFormat(["".join(letters[(i * j + i) % 16] for j in range(1, 33)) for i in range(1, 200)])
    assert learned.score("0f1e2d3c4b5a69788796a5b4c3d2e1f0") > learned.score("thequickbrownfoxjumpsoverlazydog")


def test_languages_are_told_apart_on_unseen_texts(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    seen = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    model = language.learn_languages(docs.where(seen))
    right = language.predict_languages(docs.where(~seen), model).select((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert right.agg(F.avg(right.columns[0])).first()[0] >= 0.95


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([("the cat", "en"), ("le chat", "fr"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.learn_languages(docs)
    odd = _docs(spark, [None, "", "12 + 3!", "the cat sat", "the " * 400_000]).withColumn("score", F.lit("replaced"))
    rows = language.predict_languages(odd, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "en"]
    assert all(0 <= r["score"] <= 1 and r["found"] == "kept" for r in rows)
    nothing = language.predict_languages(odd, language.learn_languages(docs.where("false")))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_copies_take_no_place_among_the_texts_learned_from(spark):
    texts = ["the cat sat on the mat", "dogs bark at night", "rain falls on every roof"]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    once, often = (language.learn_languages(d, texts_per_language=2) for d in (docs, docs.crossJoin(spark.range(5))))
    assert once.bits.shape == often.bits.shape and (once.bits == often.bits).all()


def test_tiles_find_moved_passages(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    moved = "x y Seven eight, nine TEN eleven twelve z one two three four five six q"
    partly = "one two three four five z z z"
    bench = spark.createDataFrame([(7, item, 1), (8, "too short", 1), (9, None, 1)], "item_id long, text string, doc_id int")
    docs = _docs(spark, [item, moved, partly, None, "", "nothing of the kind", item])
    leaks = benchmark_tiles.find_leaks(docs, bench).orderBy("doc_id").collect()
    assert [tuple(r) for r in leaks] == [(0, 7, 1.0, 1), (1, 7, 1.0, 2), (6, 7, 1.0, 1)]
    kept = benchmark_tiles.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}


def test_short_items_are_found_whole_or_not_at_all(spark):
    item = "Which of the following is the largest planet?"
    bench = spark.createDataFrame([(1, item), (2, "Name the metal."), (3, "?")], "item_id long, text string")
    docs = _docs(spark, ["Say which of the following is the best.", f"Quiz: {item} Jupiter", "now name the metal", "name a metal the"])
    assert sorted(map(tuple, benchmark_tiles.find_leaks(docs, bench).collect())) == [(1, 1, 1.0, 1), (2, 2, 1.0, 1)]
    assert {r["doc_id"] for r in benchmark_tiles.drop_contaminated(docs, bench).collect()} == {0, 3}


@pytest.mark.parametrize("page, text", [
    ("<p>one<p>two <b>b</b><br>next", "one\n\ntwo b\nnext"),
    ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>", "- a\n- b\n  3. x\n  4. y\n- c"),
    ("<table><tr><th>Name<th>Qty<tr><td>Long name<td>1</table>tail", "Name       Qty\nLong name  1\n\ntail"),
    ("<style>p{}</style><div hidden>no</div><div style='display:none'>no<p>no</div>yes<script>'</p>'</script>", "yes"),
    ("<pre> a\n   b</pre>", " a\n   b"),
    ("1 &lt; 2 < 3 <!-- never closed > x", "1 < 2 < 3"),
    ("<head><title>T</title><p>Hello", "Hello"),
    ("<html><head><meta charset=utf-8><title>T</title>\n<noscript><img></noscript>Hello<p>you", "Hello\n\nyou"),
    ("<div title='the hidden side of town'>a</div><nav class=\"menu hidden lg:block\">b</nav>", "a\nb"),
    ("<p title=\"style='display:none'\">a<p data-style='display:none'>b<p class = hidden>c", "a\n\nb\n\nc"),
    ("<p class='x' HIDDEN>a</p><p hidden='until-found'>b</p><p style=display:none>c</p>d", "d"),
    ("", ""),
])
def test_pages_are_laid_out(page, text):
    assert page_text.render(page) == text


@pytest.mark.parametrize("page, text", [
    ("<svg><title>no</title><text>drawn</text></svg><object>instead</object>", "drawninstead"),
    ("<select><option>One<option selected>Two</select>", "One Two"),
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p></div>", "yes"),
    ("<div style='display:none'>no<p style='visibility: visible'>no</p></div>", ""),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>a<td rowspan=3 colspan=2>b<td>x<tr><td>c<tr><td>d<td>y<tr><td>e<td>f</table>", "a  b    x\nc\nd       y\ne  f"),
])
def test_all_visible_text_stays_in_its_column(page, text):
    assert page_text.render(page) == text


def test_page_table_keeps_its_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<div>" * 5000 + "deep", "old")], "page_id int, html string, text string")
    assert [r["text"] for r in page_text.extract_text(pages).orderBy("page_id").collect()] == [None, "deep"]
