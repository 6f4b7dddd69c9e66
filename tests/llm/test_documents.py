"""Text operators against brute-force versions on small made-up rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, decontamination, jaccard_join, language_id, line_dedup
from kestrel.llm import quality_rules, queries, toxicity
from kestrel.llm.components import connected_components

LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
SPACE = " \t\n\x0b\x0c\r"
STORY = " ".join(f"word{k} told{k % 7} of{k % 5}" for k in range(60))
#: Texts made up for these tests: odd, empty, repeated and very long ones.
TEXTS = [
    None, "", " ", "\n\n", "Été", "a b c", "A  B\tC", "a b c", STORY, STORY, STORY.upper(), STORY + " and more",
    STORY.replace("word3 ", "other "), "x" * 70_000, "中文 字符。" * 40, "same words again and again " * 12,
    "Line one is long enough to have a key of its own.\n" * 3 + "short", " \x00 ünï\x1c",
]
#: A line that six made-up documents share, in several forms.
SHARED = "All of this licence line is shared by many documents."
TEXTS += [f"{k}\n {SHARED.upper() if k % 2 else SHARED}\t\nend" for k in range(6)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5)


def by_id(df):
    rows = {row["doc_id"]: row for row in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_repeated_lines_stay_in_their_last_document(docs):
    found = by_id(line_dedup.drop_repeated(docs, line_dedup.index_lines(docs)))
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for k, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(k)
    for k, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == k]
        assert (found[k].n_lines, found[k].n_dropped) == (len(lines), len(lines) - len(kept))
        assert found[k].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert found[k].score == "clash"


def test_line_index_adds_and_removes_documents(spark, docs):
    key = lambda index: sorted((bytes(r.key), r.n_docs, r.keeper) for r in index.repeated.collect())
    whole = line_dedup.index_lines(docs)
    last = docs.where(f"doc_id = {len(TEXTS) - 1}")
    without = line_dedup.remove_documents(whole, last.select("doc_id"))
    assert key(without) == key(line_dedup.index_lines(docs.where(f"doc_id < {len(TEXTS) - 1}")))
    assert key(line_dedup.add_documents(without, last)) == key(whole) != key(without)
    fewer = line_dedup.remove_documents(without, docs.where("doc_id = 20").select("doc_id"))
    assert not fewer.repeated.where(F.col("n_docs") < 5).count()


def test_benchmark_passages(spark, docs):
    items = [(1, STORY[:200]), (2, "Été"), (3, None), (4, "--"), (None, "again and again"), (1, STORY[:200])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    for block_bytes in (decontamination.BLOCK_BYTES, 100):
        found = by_id(
            decontamination.find_passages(docs, bench, block_bytes=block_bytes).withColumn(
                "n_hit", decontamination.hit_words()
            )
        )
        for k, text in enumerate(TEXTS):
            own, hit, ids = words(text), set(), set()
            for item, passage in items:
                held = words(passage)
                size = min(10, len(held))
                for i in range(len(held) - size + 1 if held else 0):
                    for j in range(len(own) - size + 1):
                        if own[j : j + size] == held[i : i + size]:
                            hit |= set(range(j, j + size))
                            ids |= {str(item)} if item else set()
            assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(own), len(hit), sorted(ids))
    kept = decontamination.remove_documents(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({4, 8, 15})
    cut = by_id(decontamination.remove_passages(docs, bench))
    assert cut[4].text == "" and cut[5].text == "a b c" and not cut[8].text.startswith("word0")


def test_quality_statistics(docs):
    found = by_id(quality_rules.with_statistics(docs))
    for k, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_rules_learn_a_threshold_and_keep_clean_rows(spark):
    clean = [(k, STORY) for k in range(300)]
    noisy = [(k, STORY.replace(" ", " ### ")) for k in range(300, 400)]
    measured = quality_rules.with_statistics(spark.createDataFrame(clean + noisy, "doc_id long, text string"))
    labels = measured.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    rules = quality_rules.learn_rules(measured, labels)
    rejected = measured.where(quality_rules.verdict(rules).isNotNull())
    assert {r.doc_id for r in rejected.collect()} == set(range(300, 400))
    assert quality_rules.learn_rules(measured, labels.limit(0)) == []


def test_tokens_round_trip(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    codec = byte_bpe.ByteBpe(ranks)
    encoded = by_id(byte_bpe.encode_documents(docs, ranks))
    decoded = by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks))
    digests = by_id(byte_bpe.round_trip_digests(docs, ranks))
    for k, text in enumerate(TEXTS):
        whole = codec._encoding.encode_ordinary(text or "")
        assert encoded[k].token_ids == whole == codec.encode(text or "", leaf_chars=9 if k != 13 else 20_000)
        assert bytes(decoded[k].decoded) == (text or "").encode()
        assert digests[k].ids_sha256 == hashlib.sha256(" ".join(map(str, whole)).encode()).hexdigest()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_similar_classes_equal_brute_force(spark, docs):
    chain = [" ".join(f"w{k}" for k in range(7 * i, 7 * i + 80)) for i in range(9)]
    rows = [*enumerate(TEXTS), *enumerate(chain, 100)]
    found = by_id(jaccard_join.similar_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    sets = {k: shingles(text) for k, text in rows}
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {
        k: (len(sets[k]), least[k]) for k in sets
    }
    assert least[108] == 100


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(500, 300)], "a long, b long")))
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(200), 0) | {500: 300, 300: 300}


def test_languages_from_few_texts(spark):
    words = {"aa": "kala mata pola rasi tuvo", "bb": "schnurz blief grompf zwick dratz"}
    text = lambda lang, k: " ".join(words[lang].split()[(k * j + j) % 5] for j in range(40))
    rows = [(k, text(lang, k), lang) for k in range(60) for lang in [("aa", "bb")[k % 2]]]
    rows += [(100, None, None), (101, "12 -", None), (102, "POLA rasi", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language_id.identify(docs, language_id.learn(docs.where("doc_id < 40"))))
    assert all(found[k].lang_pred == lang for k, _, lang in rows if lang)
    assert [found[k].lang_pred for k in (100, 101, 102)] == ["und", "und", "aa"]
    none = language_id.identify(docs, language_id.learn(docs.where("false")))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_toxicity_from_few_texts(spark):
    # The insult is a made-up word.
    rows = [(k, f"{STORY} {'grumblenit' if k % 3 == 0 else 'pleasantly'} said {k}") for k in range(150)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = by_id(toxicity.score(docs, toxicity.learn(docs, labels)))
    assert all((found[k].score >= 0.5) == (k % 3 == 0) for k, _ in rows)
    assert 0 <= found[900].score < 0.5
    one = toxicity.score(docs, toxicity.learn(docs, labels.where("toxic = 0")))
    assert one.where("score >= 0.5").count() == 0
