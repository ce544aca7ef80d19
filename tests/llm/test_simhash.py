import random
from collections import Counter

import numpy as np
import xxhash

from pollframe.llm.simhash import bucket_keys, fingerprint, fingerprint_groups, linked_fingerprints, near_codewords

dice = random.Random(4)


def plain_fingerprint(text):
    words = (text or "").lower().split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest fingerprint that links lead to, from comparing all pairs."""
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {p: top(p) for p in prints}


def flipped(value, bits):
    for b in dice.sample(range(64), bits):
        value ^= 1 << b
    return value


def test_codewords_are_one_or_six_and_shared_within_two_bits():
    words = np.arange(1 << 23, step=37)
    near, n = near_codewords(words)
    assert set(n.tolist()) == {1, 6}
    ends = np.cumsum(n)
    mine = [set(near[b - k : b].tolist()) for b, k in zip(ends[:2000], n)]
    for a in range(23):
        for b in range(a, 23):
            other, m = near_codewords(words[:2000] ^ (1 << a | 1 << b))
            stops = np.cumsum(m)
            assert all(x & set(other[e - k : e].tolist()) for x, e, k in zip(mine, stops, m))


def test_fingerprints_within_four_bits_share_a_key():
    base = [dice.getrandbits(64) for _ in range(4000)]
    other = [flipped(p, dice.randint(0, 4)) for p in base]
    one, two = (set(zip(*(x.tolist() for x in bucket_keys(np.array(p, np.uint64))))) for p in (base, other))
    assert {row for row, _ in one & two} == set(range(4000))


def test_fingerprint_follows_its_definition():
    texts = ["", "one", "One TWO three", "a b c d", "a b c d e", "é ж " * 9, " ".join(dice.choice("abcdefg") for _ in range(3000))]
    assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]
    assert fingerprint("A\tb \n\x0bc  d".encode()) == plain_fingerprint("a b c d")
    assert fingerprint("É x".encode()) != fingerprint("é x".encode()), "only A-Z lose their case"


def test_groups_equal_comparing_all_pairs(spark):
    prints = set()
    for _ in range(25):
        centre = dice.getrandbits(64)
        prints |= {flipped(centre, dice.choice([0, 1, 2, 3, 5, 7, 9])) for _ in range(20)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    want = components(prints)
    groups = {}
    for p, r in want.items():
        groups.setdefault(r, set()).add(signed(p))
    want = {p: min(g) for g in groups.values() if len(g) > 1 for p in g}
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    for crowd in (10_000, 0):
        got = {r.id: r.root for r in linked_fingerprints(table, crowd).collect()}
        assert got == want, f"with {crowd} compared at most"


def test_documents_with_odd_rows(spark):
    long = " ".join(dice.choice(["sun", "moon", "tide", "wave", "rock"]) + str(dice.randrange(50)) for _ in range(60_000))
    docs = [(7, None, 1), (3, "", 1), (9, " \n ", 1), (5, "Same words HERE", 1), (4, "same words  here", 1), (4, "same words here", 1), (None, "same words here", 1), (None, "alone", 1), (8, long, 1), (6, long + " end", 1)]
    rows = fingerprint_groups(spark.createDataFrame(docs, "doc_id long, text string, size int")).collect()
    assert len(rows) == len(docs)
    got = Counter((r.doc_id, r.component_id) for r in rows)
    assert got == Counter([(7, 3), (3, 3), (9, 3), (5, 4), (4, 4), (4, 4), (None, 4), (None, None), (8, 6), (6, 6)])
    assert {r.fingerprint for r in rows if r.doc_id in (3, 7, 9)} == {"0" * 16}
    assert {r.fingerprint for r in rows if r.doc_id in (4, 5)} == {f"{plain_fingerprint('same words here'):016x}"}


def test_no_documents(spark):
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
