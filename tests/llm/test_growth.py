"""Operators on large ids, deep and long pages, growing indexes and many letters.

All texts and pages here are made up for the tests.
"""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from kestrel.llm import html_text, jaccard_join, language_id, line_dedup
from kestrel.llm.components import connected_components


def test_components_and_joins_take_ids_near_the_largest(spark):
    top = 2**63 - 1
    links = spark.createDataFrame([(top, top - 1), (top - 1, top - 2), (-top, top - 2), (5, 6)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {top: -top, top - 1: -top, top - 2: -top, -top: -top, 5: 5, 6: 5}
    story = " ".join(f"word{k}" for k in range(100))
    docs = spark.createDataFrame([(top - k, f"{story} end{k}") for k in range(4)], "doc_id long, text string")
    assert {r["component_id"] for r in jaccard_join.similar_classes(docs).collect()} == {top - 3}


def test_a_line_index_grows_tenfold_by_additions(spark):
    def docs(first, last):
        lines = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda k: F.concat(F.lit("a repeated line, made long enough for a key "), k))
        return spark.range(5).select((F.col("id") + first * 10).alias("doc_id"), F.array_join(lines, "\n").alias("text"))

    index = line_dedup.index_lines(docs(1, 600))
    added = docs(601, 6000)
    index = line_dedup.add_documents(index, added)
    assert index.repeated.count() == 6000
    kept = {r["doc_id"]: r["n_dropped"] for r in line_dedup.drop_repeated(docs(1, 600).union(added), index).collect()}
    assert sorted(kept.values()) == [0, 0, *[600] * 4, *[5400] * 4]
    one = index.filters.select(F.octet_length("cells")).first()[0]
    groups = line_dedup._shard_groups(index.filters)
    assert sum(map(len, groups)) == line_dedup.SHARDS and one < line_dedup.MAX_FILTER_BYTES


def test_filters_in_several_groups_find_the_same_lines(spark, monkeypatch):
    text = "\n".join(f"another repeated line that has a key of its own {k}" for k in range(300))
    docs = spark.range(6).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    index = line_dedup.index_lines(docs)
    whole = sorted(map(repr, line_dedup.repeated_lines(docs, index).select("doc_id", F.size("drop")).collect()))
    monkeypatch.setattr(line_dedup, "MAX_FILTER_BYTES", 100)
    assert len(line_dedup._shard_groups(index.filters)) > 5
    assert sorted(map(repr, line_dedup.repeated_lines(docs, index).select("doc_id", F.size("drop")).collect())) == whole


def longest_matches(known, text):
    """Phrases of ``text`` by looking each one up in the text that is known."""
    plain = lambda t: re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in t.lower()))
    known, phrase, n = plain(known), "", 1 if text else 0
    for letter in plain(text):
        if phrase + letter in known:
            phrase += letter
        else:
            n, phrase = n + 1, letter if letter in known else ""
    return n


def test_phrases_are_the_longest_matches():
    known = {"a": ["the cat sat on the mat. Ünder 12 trees", "中文字符 在这里"], "b": ["le chat noir est là", "и кот сидит", ""]}
    model = language_id.fit(known)
    rng = random.Random(8)
    texts = ["".join(rng.choices("the catLE noirsmü中文кот 1.Ω", k=rng.randrange(60))) for _ in range(200)]
    needed, _ = language_id.phrases(model, texts)
    for row, name in zip(needed, model.languages):
        assert row.tolist() == [longest_matches(" ".join(known[name]), text) for text in texts]


def test_languages_are_learned_from_whole_texts(spark):
    rows = [(k, "x" * 50 + f" ending{k % 2} " * 3, f"l{k % 2}") for k in range(8)] + [(9, None, "l0"), (10, "text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs, per_language=2)
    assert model.languages == ["l0", "l1"]
    needed, _ = language_id.phrases(model, ["x" * 50 + " ending"])
    assert needed.tolist() == [[1], [1]]


def page(body, k):
    return f"<html><body><div class='top'>Site of all</div><main><p>Story {k} begins.</p>{body}</main></body></html>"


def test_deeply_nested_and_very_long_pages():
    deep = [page("<div>" * 5000 + f"<p>deep text {k}</p>", k) for k in range(2)]
    assert html_text.learn_wrapper(deep) is not None
    assert "deep text 0" in html_text.main_text(deep[0], None)
    began = time.time()
    tables = [page("<table>" + "".join(f"<tr><td>{k} {n}</td></tr>" for n in range(rows)) + "</table>", k) for k, rows in enumerate((10_000, 9_990))]
    assert html_text.learn_wrapper(tables) is not None
    mixed = [page("".join(f"<div class='{random.Random(n * k).choice('abcdef')}'><p>{n}</p></div>" for n in range(5000)), k) for k in (1, 2)]
    assert html_text.learn_wrapper(mixed) is not None
    assert time.time() - began < 30


@pytest.mark.parametrize("size", [12, 300])
def test_lists_of_any_length_share_a_longest_subsequence(size):
    left, right = (random.Random(seed).choices("abcdef", k=size) for seed in (1, 2))
    longest = [[0] * (size + 1) for _ in range(size + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
    pairs = sorted(html_text._aligned(left, right))
    assert len(pairs) == longest[-1][-1]
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_formulas_stay_in_the_text():
    assert "x + 1" in html_text.main_text(page("<p>Take <math><mi>x</mi> + <mn>1</mn></math> here.</p>", 1), None).replace("\n\n", " ")


def test_matched_nodes_are_in_order_and_alike():
    a, b = (html_text.parse(page("".join(f"<{t}>{t}</{t}>" for t in tags), 1)) for tags in (["h2", "p", "ul", "p"], ["p", "h2", "ul", "pre"]))
    size, pairs = html_text.matched(a, b)
    assert size == len(pairs) and all(x.label == y.label for x, y in pairs)
    assert {"main", "ul"} <= {x.tag for x, _ in pairs}
