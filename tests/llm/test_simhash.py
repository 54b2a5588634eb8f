"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from civicflow.llm import simhash
from civicflow.llm.components import connected_components
from tests.llm.samples import DOCUMENTS, documents, odd_texts, prose


def plain_fingerprint(text, shingle=4):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    found = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in found]
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i : i + shingle]), 42) for i in range(max(1, len(found) - shingle + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(codes, radius):
    group = list(range(len(codes)))
    for i, j in itertools.combinations(range(len(codes)), 2):
        if (codes[i] ^ codes[j]).bit_count() <= radius and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_a_mask_misses_any_bits_within_the_radius(radius):
    masks = [m % 2**64 for m in simhash.covering_masks(radius)]
    rng = random.Random(radius)
    for _ in range(3000):
        flipped = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not mask & flipped for mask in masks)


def test_spanning_links_connect_what_pairs_connect():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    codes = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(40)})
    signed = np.array(codes, np.uint64).view(np.int64)
    place = {int(c): i for i, c in enumerate(signed)}
    group = list(range(len(codes)))
    for a, b in simhash.spanning_links(signed, 4):
        for x, y in zip(a, b, strict=True):
            low, high = sorted((group[place[int(x)]], group[place[int(y)]]))
            group = [low if g == high else g for g in group]
    assert group == plain_groups(codes, 4)


def test_groups_match_all_pairs(spark):
    texts = odd_texts()
    for seed in range(12):
        words = prose(seed, 400)
        for copy in range(5):  # near copies: a few words differ
            changed = list(words)
            for at in random.Random(seed * 100 + copy).sample(range(400), copy):
                changed[at] = "changed"
            texts.append(" ".join(changed))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert [got[i].code % 2**64 for i in range(len(texts))] == codes
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(codes, 4)


def test_large_buckets_are_compared_in_blocks(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    codes = sorted({centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(200)})
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(frame, 4, block=16)).collect()}
    expected = plain_groups(codes, 4)
    assert [roots.get(c, c) for c in codes] == [codes[g] for g in expected]


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, ["same text here now", "other words in this one", "same text here now"])
    kept = simhash.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_different_texts_without_or_with_one_id_stay(spark):
    texts = [" ".join(prose(seed, 80)) for seed in range(8)]
    rows = [(None, t) for t in texts[:5]] + [(None, texts[0]), (7, texts[4]), (7, texts[5]), (7, texts[6]), (7, texts[6]), (9, texts[7]), (None, None), (None, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(9, texts[7]), (None, "")]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted((i or 0, t) for i, t in expected)


def test_chains_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, 51), (51, 50), (7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 10 for i in range(11, 41)}, 51: 50}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0
