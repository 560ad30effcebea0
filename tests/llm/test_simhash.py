"""Near-duplicate groups equal those found by comparing every pair."""

import random

import xxhash

from docgov.llm.components import connected_components
from docgov.llm.simhash import fingerprint_of, keep_one_per_group, links, near_duplicate_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_votes():
    for text in ("", " \n", "One", "one two", "One two three", "a b c d e a b c " * 40, "é É a\x0bb\x0cc"):
        assert fingerprint_of(text.encode()) % 2**64 == plain_fingerprint(text)
    assert fingerprint_of(None) == 0


def groups_by_brute_force(prints, max_bits=3):
    nodes = sorted(set(prints))
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if (a ^ b).bit_count() <= max_bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_links_find_every_close_pair(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    near = [b ^ sum(1 << i for i in pick.sample(range(64), k)) for b in base for k in (0, 1, 2, 3, 4, 5)]
    signed = sorted({n - 2**64 if n >= 2**63 else n for n in near})
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    frame = spark.createDataFrame([(s,) for s in signed], "print bigint")
    for segments in (2, 4):
        assert {tuple(r) for r in links(frame, "print", 3, segments).collect()} == want


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 3), (201, 7), (201, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "x int, y int"), "x", "y").collect())
    assert found == {i: 100 for i in range(100, 141)} | {7: 7} | {i: 7 for i in range(200, 230)}
    assert connected_components(spark.createDataFrame([], "x int, y int"), "x", "y").count() == 0


def documents():
    """Made-up texts: copies, near copies, blanks, nulls and repeated ids."""
    pick = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(12):
        text = pick.choices(words, k=400)
        rows += [(10 * i + 9, " ".join(text)), (10 * i + 1, " ".join(text))]
        text[200] = "changed"
        rows.append((10 * i + 3, " ".join(text)))
    return [*rows, (500, None), (501, ""), (None, " "), (502, "w1"), (502, "w1"), (502, "w2 w3 w4 w5"), (None, "w9 w8")]


def test_groups_and_survivors_match_brute_force(spark):
    rows = documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, print string")
    prints = [plain_fingerprint(t) for _, t in rows]
    group = groups_by_brute_force(prints)
    least = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            least[group[p]] = min(i, least.get(group[p], i))
    want = sorted((str(i), f"{p:016x}", str(least.get(group[p]))) for (i, _), p in zip(rows, prints))
    found = near_duplicate_groups(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(tuple(map(str, r)) for r in found.collect()) == want
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(group[plain_fingerprint(r.text)] for r in kept.collect()) == sorted(set(group.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert keep_one_per_group(docs).count() == 0
