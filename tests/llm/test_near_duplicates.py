import random
import re

import pytest
import xxhash

from runnel.llm import near_duplicates as nd
from runnel.operators.paths import component_roots

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {p: p for p in prints}

    def find(p):
        while group[p] != p:
            p = group[p]
        return p
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4:
                group[find(a)] = find(b)
    found = {}
    for p in prints:
        found.setdefault(find(p), set()).add(p)
    return {frozenset(g) for g in found.values() if len(g) > 1}


def test_fingerprints_match_definition(odd_docs):
    texts = [r["text"] for r in odd_docs.orderBy("doc_id").collect()]
    rows = nd.fingerprints(odd_docs).collect()
    assert sorted(r["fingerprint"] % 2 ** 64 for r in rows) == sorted(map(plain_fingerprint, texts))
    assert {r["size"] for r in rows} == {"kept"}


@pytest.mark.parametrize("crowded", [2048, 3])
def test_links_join_all_close_fingerprints(spark, crowded):
    rng = random.Random(3)
    prints = set()
    for _ in range(12):  # chains, so that far ends are only joined by what lies between
        at = rng.getrandbits(64)
        for _ in range(5):
            prints.add(at - (1 << 64) if at >> 63 else at)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                at ^= 1 << bit
    links = nd.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), crowded=crowded)
    assert all(((r["a"] ^ r["b"]) & (2 ** 64 - 1)).bit_count() <= 4 for r in links.collect())
    found = {}
    for row in component_roots(links, "a", "b").collect():
        found.setdefault(row["root"], {row["root"]}).add(row["v"])
    assert {frozenset(g) for g in found.values()} == plain_groups(prints)


def test_groups_of_odd_rows(odd_docs):
    groups = {(r["doc_id"], r["component_id"]) for r in nd.near_duplicates(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (7, 7)} <= groups  # texts without words are alike
    kept = nd.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7]


def test_an_id_on_two_texts_loses_neither(spark):
    # Made-up texts; each stands under two ids, and they share one.
    a, b = "the first of two texts about rivers", "another one on the price of bread"
    rows = [(3, a), (7, a), (7, b), (9, b), (None, b), (None, "alone without an id"), (None, "alone without an id")]
    kept = nd.keep_first(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(3, a), (7, b), (None, "alone without an id")]


def test_empty_table(odd_docs):
    assert nd.near_duplicates(odd_docs.limit(0)).count() == 0
