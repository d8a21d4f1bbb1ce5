"""Source divergence, vector clustering and byte-pair encoding against brute force."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.llm import bpe, clustering, divergence, jobs


def _divergence_by_hand(rows, least_docs, most):
    """Every term of every pair of sources, one after the other."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode().lower())
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        docs[lang].update(set(terms))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counted):
            total = sum(counted[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counted[t] + 1) // total for t in kept}

        p, q = shares(counts[lang, source]), shares(counts[lang])
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        pairs = []
        for _, other in (g for g in groups if g[0] == lang and g[1] != source):
            r = shares(counts[lang, other])
            pairs.append((-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other.encode()))
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
            result |= {(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found)}
    return result


@pytest.mark.parametrize("groups_per_block, terms_per_block", [(64, 20_000), (2, 7)])
def test_divergence_equals_comparing_every_pair(spark, groups_per_block, terms_per_block):
    rng = random.Random(3)
    words = ["Ab", "ab", "éa", "Éa", "x1y", "zz", "q-r", "漢字", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(rng.choices(words[: rng.randrange(1, len(words))], k=rng.randrange(40))), rng.choice(["en", "de"]),
             f"s{rng.randrange(5)}") for _ in range(120)]
    # Odd rows: nothing to read, a source and a language of their own, a group without kept terms.
    rows += [(None, None, None), ("", "en", None), ("only here", "fr", "s1"), ("12 34", "fr", "s2"), ("ab " * 3000, "en", "s9")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as n")
    found = divergence.source_divergence(
        docs, most_terms=5, groups_per_block=groups_per_block, terms_per_block=terms_per_block).collect()
    assert {tuple(r) for r in found} == _divergence_by_hand(rows, 3, 5) and len(found) == len(set(found))


def _clusters_by_hand(vectors, starts, rounds):
    centroids = [list(c) for c in starts]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        placed = [nearest(x)[1] for x in vectors]
        for i in range(len(centroids)):
            own = [x for x, at in zip(vectors, placed) if at == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return [nearest(x) for x in vectors], centroids


@pytest.mark.parametrize("size", [1.0, 9000.0, 90_000.0])
def test_clusters_equal_full_scans(spark, size):
    rng = random.Random(4)
    middles = [[rng.gauss(0, size) for _ in range(6)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, size / 4) for m in rng.choice(middles)]) for i in range(600)]
    rows += [(600 + i, rows[i][1]) for i in range(40)]  # copies
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as x")
    found, centroids = clustering.cluster_vectors(table, 9, 6, F.col("id"), dimensions=6)
    whole = [[math.floor(256 * x) for x in v] for _, v in rows]
    expected, means = _clusters_by_hand(whole, whole[:9], 6)
    assert {r.id: (r.distance, r.cluster) for r in found.collect()} == {i: e for (i, _), e in zip(rows, expected)}
    assert centroids.tolist() == means


def test_bounds_hold_and_loosen_less_than_the_drift():
    rng = np.random.default_rng(1)
    spared = 0
    for _ in range(200):
        old = rng.normal(0, 100, (4, 3))
        new, radii = old + rng.normal(0, 20, old.shape), rng.uniform(1, 80, 4)
        loosened = clustering.approach(old, new, radii)
        ways = rng.normal(size=(300, 3))
        inside = ways / np.linalg.norm(ways, axis=1)[:, None] * rng.uniform(0, 1, (300, 1))
        drifts = np.linalg.norm(new - old, axis=1)
        for i in range(4):
            points = old[i] + inside * radii[i]
            nearer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1) for j in range(4) if j != i]
            assert np.max(nearer) <= loosened[i] + 1e-9
            spared += np.delete(drifts, i).max() - loosened[i] > 1e-6
    assert spared > 200


def test_small_and_empty_vector_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert clustering.cluster_vectors(none, 3, 2, F.col("id"), dimensions=2)[0].count() == 0
    two = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 3.0])], "vec_id long, embedding array<float>")
    rows, centroids = clustering.cluster_vectors(two, 3, 2, F.col("id"), dimensions=2)
    assert sorted(tuple(r) for r in rows.select("id", "cluster", "distance").collect()) == [(1, 0, 0), (2, 1, 0)]


@pytest.fixture(scope="module")
def vocabulary():
    with open(jobs.default_vocabulary(), "rb") as file:
        return bpe.Vocabulary.parse(file.read())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words, runs of one character, rare characters, markers, long and empty ones."""
    rng = random.Random(5)
    letters = ["ab", "aab ", "etaoinshr  ", "abcdefghij '  \n\t.,-—é漢字ß’0123", "=-_ \n", "\x00\x1c\x85  a²ⅷ٣"]
    found = ["".join(rng.choices(rng.choice(letters), k=rng.randrange(300))) for _ in range(400)]
    found += ["".join(chr(rng.choice([rng.randrange(1, 0xd800), rng.randrange(0xe000, 0x20000)])) for _ in range(60)) for _ in range(60)]
    return [*found, None, "", " ", "it's we'll I'D", "one <|endoftext|> two", "a b " * 400_000, "x" * 5000]


def test_ids_equal_those_of_the_public_library(spark, vocabulary, texts):
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=bpe.PIECE.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as body")
    expected = {i: plain.encode_ordinary(text or "") for i, text in enumerate(texts)}
    encoded = bpe.encode_documents(docs, jobs.default_vocabulary())
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    decoded = bpe.decode_documents(encoded, jobs.default_vocabulary())
    assert {r.doc_id: bytes(r.body) for r in decoded.collect()} == {i: (text or "").encode() for i, text in enumerate(texts)}
    for r in bpe.digest_round_trip(docs, jobs.default_vocabulary()).collect():
        ids = expected[r.doc_id]
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_a_million_spaces(vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.splitext(jobs.default_vocabulary())[0] + ".json")
    text = " " * 1_000_000 + "end"
    ids = [x for _, part in bpe.Encoder(vocabulary).encode([text]) for x in part]
    assert ids == plain.encode(text, add_special_tokens=False).ids


def test_changes_equal_encoding_anew(vocabulary):
    rng = random.Random(6)

    def some(n):
        return bytes(rng.choice(b"aabbeth in") for _ in range(n))

    work = []
    for _ in range(300):
        body = some(rng.randrange(900))
        start = rng.randrange(len(body) + 1)
        stop = min(len(body), start + rng.randrange(9))
        table, new = bpe.PrefixTable(vocabulary, body), some(rng.randrange(6))
        work.append(table.replace(start, stop, new))
        table.append(b"tail")
        assert table.ids() == bpe.PrefixTable(vocabulary, body[:start] + new + body[stop:] + b"tail").ids()
    assert max(work) < 400  # not the whole rest


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0
    assert bpe.digest_round_trip(docs, jobs.default_vocabulary()).count() == 0
