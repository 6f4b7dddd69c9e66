"""Conversation repair, SimHash classes and hard negatives against brute force.

All chat turns, texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import audit_trail, conversation_repair, hard_negatives, simhash
from kestrel.llm.components import connected_components

DIALOGUE = re.compile(r"(s?(ua)+)?")


def tried_edits(initials, faults):
    """The cheapest edits by trying all, with up to two insertions in a row."""
    best = [(2 * len(initials), "D" * len(initials))]  # deleting every turn always works

    def go_on(at, inserted, roles, edits, cost):
        if cost > best[0][0]:
            return
        if at == len(initials) and DIALOGUE.fullmatch(roles):
            best[0] = min(best[0], (cost, edits))
        if inserted < 2:
            for role in "ua":
                go_on(at, inserted + 1, roles + role, edits + "I", cost + 5)
        if at == len(initials):
            return
        go_on(at + 1, 0, roles, edits + "D", cost + 2)
        if faults[at] not in "bd":
            cost += 5 * (faults[at] == "t")
            go_on(at + 1, 0, roles + initials[at], edits + "K", cost)
            for role in "ua":
                go_on(at + 1, 0, roles + role, edits + "R", cost + 1)

    go_on(0, 0, "", "", 0)
    return best[0]


def planned(initials, faults):
    plans = audit_trail.cheapest_edits(initials, faults)
    return min(plans[end] for end in audit_trail.ENDS if end in plans)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for n in range(6):
        for _ in range(60):
            initials = "".join(rng.choices("suuaa?", k=n))
            faults = "".join(rng.choices("....bdt", k=n))
            assert planned(initials, faults) == tried_edits(initials, faults)


def test_equal_edits_are_one_node_even_if_hashes_collide(monkeypatch):
    monkeypatch.setattr(audit_trail, "_PRIME", 7)
    rng = random.Random(4)
    for _ in range(50):
        initials = "".join(rng.choices("sua", k=5))
        assert planned(initials, "." * 5) == tried_edits(initials, "." * 5)


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 5, "user", " \t"), (2, 7, "assistant", "cut of"),
    (3, None, None, None), (3, None, "assistant", "First!"), (3, 2, "user", None),
    (None, 1, "user", "A row without a conversation."), (None, 2, "narrator", "An unknown role."),
    (4, -(2**63), "", "No role."), (4, 2**63 - 1, "assistant", "x" * 50_000 + "."),
]


def conversations(spark, rows):
    made = [(*row, "clash") for row in rows]
    return spark.createDataFrame(made, "conv_id long, turn long, role string, text string, audit string")


def reports(df):
    return {r["conv_id"]: tuple(r)[1:] for r in df.collect()}


def test_repaired_conversations(spark):
    repaired = conversation_repair.repair(conversations(spark, TURNS).repartition(3))
    found = reports(conversation_repair.repair_report(repaired))
    digest = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hello."))
    # Keeping the cut answer costs 5; dropping both turns that are left costs 4.
    assert found[2] == (5, 1, 1, 1, 2, 8, "DDDD", digest())
    assert found[3] == (0, 2, 0, 0, 1, 6, "DDD", digest())
    assert found[None][-3:] == (1, "KR", digest("user:A row without a conversation.", "assistant:An unknown role."))
    assert found[4][0] == 2**63 - 1 and found[4][5:7] == (1, "RK")
    turns = conversation_repair.repaired_turns(repaired).where("conv_id = 1").orderBy("position").collect()
    assert [t["role"] for t in turns] == ["system", "user", "assistant"]
    assert conversation_repair.repair(conversations(spark, [])).count() == 0


def test_a_long_conversation_gives_the_same_in_pieces(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No?", "", "open end", *(f"Reply {k}." for k in range(200))]
    rows = [
        (7 if rng.random() < 0.7 else None, rng.choice([None, k, k]), rng.choice(["user", "assistant", "system", ""]), rng.choice(texts))
        for k in range(400)
    ]
    df = conversations(spark, rows).repartition(3)
    whole = conversation_repair.repair(df)
    cut = conversation_repair.repair(df, long_rows=9)
    assert cut.where("in_pieces").count() > 40
    assert reports(conversation_repair.repair_report(cut)) == reports(conversation_repair.repair_report(whole))


def counted_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(marks):
    """The smallest index that links of at most two bits lead to, for each mark."""
    least = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_fingerprint_classes(spark):
    story = " ".join(f"Word{k} told{k % 7} öf{k % 5}" for k in range(300))
    texts = [None, "", "\t\n", "one", "ONE", "one two", "one two three", story, story + " end", story.replace("Word9 ", "w "), story, "中 文 字 符", "x" * 200_000]
    docs = spark.createDataFrame([(k + 2**62, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r["doc_id"] - 2**62: r for r in simhash.near_duplicate_classes(docs.repartition(4)).collect()}
    marks = [counted_fingerprint(t) for t in texts]
    assert [found[k]["fingerprint"] % 2**64 for k in range(len(texts))] == marks
    assert [found[k]["component_id"] - 2**62 for k in range(len(texts))] == linked(marks)
    assert simhash.near_duplicate_classes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [2, 64])
def test_close_fingerprints_also_where_many_share_a_segment(spark, crowded):
    rng = random.Random(6)
    marks = {0, 2**64 - 1, 2**63}
    for centre in (rng.getrandbits(64), 0):
        for _ in range(60):
            mark = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                mark ^= 1 << bit
            marks.add(mark)
    signed = sorted(m - 2**64 if m >> 63 else m for m in marks)
    df = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    links = simhash.close_fingerprints(df, crowded)
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= 2 for r in links.collect())
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    least = linked([m % 2**64 for m in signed])
    assert [found.get(m, m) for m in signed] == [signed[k] for k in least]


def sorted_out(rows, anchors, scale=256):
    """Hard negatives by scoring every pair of rows."""
    ok = lambda r: r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])
    rows = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in {(r[0], r[1], tuple(r[2] or ())): r for r in rows if ok(r)}]
    found = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p]
            found += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(inside[:5])]
    return sorted(found)


def test_hard_negatives(spark):
    rng = random.Random(7)
    near = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, 0.3) for x in rng.choice(near)]) for i in range(300)]
    rows += [(i, 1, near[0]) for i in range(300, 340)]  # many equal vectors
    rows += [(400, None, near[0]), (401, 1, None), (402, 1, [1.0, None]), (403, 2, [math.nan] * 6), (404, 2, [math.inf] * 6)]
    rows += [(405, 2, [3.0, 1.0]), (406, 1, []), (407, 9, near[1]), rows[0], rows[5]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, block int")
    found = hard_negatives.mine(df.repartition(5), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted_out(rows, set(range(0, 500, 20)))
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(df, F.lit(False)).count() == 0


def test_anchors_and_blocks_do_not_pass_through_the_driver(spark, monkeypatch):
    for limit, value in {"BLOCK_ROWS": 16, "SECTION_BYTES": 500, "PART_BYTES": 200}.items():
        monkeypatch.setattr(hard_negatives, limit, value, raising=False)
    rng = random.Random(8)
    rows = [(i, rng.randrange(3), [rng.gauss(0.5, 1) for _ in range(6)]) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted_out(rows, set(range(0, 400, 10)))


def test_blocks_beyond_the_windows_are_not_read():
    zones = object.__new__(hard_negatives._Zones)
    zones.low = hard_negatives._Zones._outwards([b"".join(v.to_bytes(8, "little", signed=True) for v in side) for side in ((0, 0), (90, 90))], -math.inf)
    zones.high = hard_negatives._Zones._outwards([b"".join(v.to_bytes(8, "little", signed=True) for v in side) for side in ((10, 10), (99, 99))], math.inf)
    np = hard_negatives.np
    anchor = np.array([[1, 1]])
    needed = zones.in_windows(anchor, np.array([[150.0]]), np.array([[190.0]]), slice(0, 2))
    assert needed.tolist() == [[False, True]]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    np = hard_negatives.np
    cells = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    keys = hard_negatives.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
