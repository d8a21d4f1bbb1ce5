"""Corpus operators on small tables, against brute force where there is one answer."""

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
    url_filter,
)
from tabrisk.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, row string, id int, digest int"


def _docs(spark, texts, **columns):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], "r", 1, 2)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(rng, n, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, a shared passage, one long text, empty and NULL ones."""
    rng = random.Random(4)
    base, passage = _words(rng, 200), _words(rng, 40)
    edited = []
    for _ in range(25):
        words = base.split()
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(len(words))] = rng.choice(["new", "other", f"e{rng.random()}"])
        edited.append(" ".join(words))
    unique = [_words(rng, rng.randrange(1, 120)) for _ in range(20)]
    return [base, *edited, *(f"{u} {passage} {u[::-1]}" for u in unique), *unique, base.replace(" ", "\t\n"), base.upper(),
            _words(rng, 30_000), "", None, "  ", "a b", "A  b", "é" * 120, "é" * 120]


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for _ in range(500):
        letters, most = rng.choice([(1, 40), (2, 40), (5, 40), (256, 40), (1, 300), (3, 500)])
        text = bytes(rng.randrange(letters) for _ in range(rng.randrange(most)))
        array = suffix_array(text).tolist()
        assert array == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(text, array)
        for a, b in zip(array, array[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def test_repeats_are_cut_as_by_brute_force(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - 99):
            if body[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(body[at:at + 100])
        expected[i] = bytes(b for b, g in zip(body, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.cut_repeats(_docs(spark, texts)).collect()} == expected


def test_near_duplicates_match_all_pairs(spark, texts):
    def runs(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = [runs(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_exact_duplicates_and_survivors(spark, texts):
    def plain(text):
        body = (text or "").encode()
        middle = b" ".join(body.split())
        edges = (b" " * (body[:1].isspace()), b" " * (body[-1:].isspace() and bool(middle)))
        return edges[0] + middle + edges[1]

    first = {}
    for i, text in enumerate(texts):
        first.setdefault(plain(text), i)
    docs = _docs(spark, texts)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: r.keep_id for r in got} == {i: first[plain(t)] for i, t in enumerate(texts)}
    assert all(r.text_sha256 == hashlib.sha256(plain(texts[r.doc_id])).hexdigest() for r in got)
    left = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(first.values())


def test_trie_spills_without_losing_copies():
    rng = random.Random(2)
    rows = [(f"{rng.randrange(300):b}".encode() * rng.randrange(1, 9), rng.randrange(99)) for _ in range(4000)]
    trie, expected = exact_dedup.PatriciaTrie(limit=20_000), {}
    for text, owner in rows:
        trie.insert(text, owner)
        if trie.full:
            trie.spill()
        low, n = expected.get(text, (owner, 0))
        expected[text] = (min(low, owner), n + 1)
    assert {text: (owner, n) for text, owner, n in trie.entries()} == expected


def test_sharding_moves_rows_only_to_the_new_shard(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id = 5, null, 'é') as text")
    rows = sharding.shard_documents(docs, 40).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert 50 < sum(r.grown_shard == 40 for r in rows) < 150
    for shard in range(40):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 60 < len(slots) < 140
    assert {r.size for r in rows} == {18, 16}


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(3)
    texts = [_words(rng, rng.randrange(0, 60)) for _ in range(1200)]
    source = [None if i % 9 == 0 else f"s{i % 3}" for i in range(1200)]
    docs = _docs(spark, texts, source=source)
    rows = mixing.mix_sources(docs, (5, 2, 1), 1.5).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7), (5, 2, 1), 1.5).collect())
    total = sum(len(t.split()) for t in texts)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for name, (target, size) in targets.items():
        taken = sum(r.size * r.copies for r in rows if r.source == name)
        assert target <= 2 * size and taken == pytest.approx(target, rel=0.05)
    mixed = mixing.take_copies(docs, mixing.mix_sources(docs, (5, 2, 1), 1.5))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_best_fit_never_overfills_and_packs_tightly():
    lengths = np.random.default_rng(1).integers(1, 2049, 5000)
    bins, offsets = packing.best_fit(lengths, 2048)
    for b in np.unique(bins):
        own = np.argsort(offsets[bins == b])
        sizes = lengths[bins == b][own]
        assert sizes.sum() <= 2048 and (offsets[bins == b][own] == np.append(0, np.cumsum(sizes)[:-1])).all()
    assert len(np.unique(bins)) <= 1.02 * -(-lengths.sum() // 2048)


def test_packed_ids_round_trip(spark, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    found: dict[int, list] = {}
    # Made-up texts with the vocabulary's end-of-text marker, which is one id.
    texts = [*texts, "one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "<|endoftext| >", "a  <|endoftext|>  b" * 40]
    docs = _docs(spark, texts)
    for r in packing.tokenise(docs, f"{folder}/byte_bpe_50k.tiktoken", 64, with_ids=True).collect():
        found.setdefault(r.doc_id, []).append((r.piece, r.ids))
    for i, text in enumerate(texts):
        ids = [x for _, piece in sorted(found[i]) for x in piece]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    rows = packing.pack_sequences(docs, f"{folder}/byte_bpe_50k.tiktoken", 64).collect()
    assert all(len(r.ids) == sum(r.lengths) <= 64 for r in rows)
    assert sum(len(r.ids) for r in rows) == sum(len(ids) for pieces in found.values() for _, ids in pieces)


def test_fingerprints_and_search(spark, texts):
    prints = simhash.fingerprint_texts(_docs(spark, texts)).select("doc_id", "fingerprint")
    by_id = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert by_id[len(texts) - 1] == by_id[len(texts) - 2]
    values = {i: int(f, 16) for i, f in by_id.items()}

    def far(a, b):
        return bin(a ^ b).count("1")

    assert far(values[0], values[1]) < 35 < far(values[0], values[40])
    expected = {(by_id[a], by_id[b]) for a in by_id for b in by_id if far(values[a], values[b]) <= 20}
    assert {(r["query"], r.fingerprint) for r in simhash.find_within(prints, prints, 20).collect()} == expected


def test_tasks_hold_few_segments_at_a_time(texts, monkeypatch):
    """A batch with many segments leaves in several parts, which together hold all of them."""
    class Rows:
        def mapInArrow(self, read, schema):
            bodies = [(t or "").encode() for t in texts]
            batch = pa.RecordBatch.from_arrays([pa.array(range(len(bodies)), pa.int64()), pa.array(bodies, pa.binary())], ["id", "body"])
            return list(read([batch]))

    def parts(most):
        monkeypatch.setattr(suffix_dedup, "MOST_SEGMENTS", most)
        return suffix_dedup._segment_counts(Rows(), "long"), suffix_dedup._segment_rows(Rows(), "long")

    for whole, small in zip(parts(10**9), parts(10)):
        assert len(whole) == 1 and len(small) > 1 and max(part.num_rows for part in small) == 10
        sums = []
        for found in (whole, small):
            rows = [row for part in found for row in part.to_pylist()]
            sums.append(sum(row["n"] for row in rows) if "n" in rows[0] else rows)
        assert sums[0] == sums[1]


def test_near_search_finds_what_comparing_all_finds(spark):
    """Made-up fingerprints, each with copies that differ as those of texts 75% alike do."""
    rng = random.Random(6)
    values = [rng.getrandbits(128) for _ in range(300)]
    copies = [v ^ sum((rng.random() < 0.172) << bit for bit in range(128)) for v in values for _ in range(5)]

    def table(numbers):
        return spark.createDataFrame([(f"{n:032X}",) for n in numbers], "fingerprint string")

    expected = {(f"{a:032X}", f"{b:032X}", d) for a in values for b in copies + values
                if (d := (a ^ b).bit_count()) <= simhash.NEAR_BITS}
    found = [tuple(r) for r in simhash.find_near(table(values), table(copies + values)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert len(expected) > 0.95 * (len(copies) + len(values))


@pytest.mark.parametrize("most", [30, 1000])
def test_near_search_misses_no_pair_at_its_radius(spark, monkeypatch, most):
    """Made-up fingerprints exactly 31 and 32 bits apart, searched with queries sent everywhere and dealt out."""
    monkeypatch.setattr(simhash, "MOST_BROADCAST", most)
    rng = random.Random(8)
    values = [rng.getrandbits(128) for _ in range(100)]
    copies = {v: [v ^ sum(1 << bit for bit in rng.sample(range(128), n)) for n in (31, 31, 32)] for v in values}

    def table(numbers):
        return spark.createDataFrame([(f"{n:032X}",) for n in numbers], "fingerprint string")

    found = simhash.find_near(table(values), table(c for near in copies.values() for c in near), 31).collect()
    assert sorted(tuple(r) for r in found) == sorted((f"{v:032X}", f"{c:032X}", 31) for v in values for c in copies[v][:2])
    assert simhash.find_near(table(values).where("false"), table(values)).count() == 0


def test_url_rules(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "a.net", "/en/")]
    urls = {"http://A.net/en/x?q": ("a.net", "/en/x", "a.net/en/", "allow"), "x://b.a.net/fr": ("b.a.net", "/fr", "net/", "block"),
            "http://xnet/": ("xnet", "/", None, "allow"), "http://net": ("net", "", None, "allow"),
            "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert list(urls.values()) == [got[i] for i in range(len(urls))]


def test_languages_and_toxicity_on_held_out_texts(spark):
    """Made-up languages told apart by their letters, and a made-up insult that marks toxic texts."""
    rng = random.Random(5)

    def text(letters, extra=()):
        return " ".join([*("".join(rng.choices(letters, k=5)) for _ in range(30)), *extra])

    rows = [(i, text("abcde" if i % 2 else "defgh", ["zzfoul"] * (i % 5 == 0)), "xy"[i % 2], int(i % 5 == 0))
            for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language.fit_language_model(table.where("doc_id < 400"))
    held = table.where("doc_id >= 400")
    assert language.identify_language(held, model).where("lang = lang_pred").count() == 200
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½!")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_language(odd, model).collect()} == {"und"}

    judge = toxicity.fit_toxicity_model(table.where("doc_id < 400"))
    scored = toxicity.score_toxicity(held, judge).join(held, "doc_id")
    assert scored.where("(score >= 0.3) = (toxic = 1)").count() == 200
    assert toxicity.score_toxicity(odd, judge).where("score < 0.3").count() == 3


def test_empty_tables(spark):
    docs = _docs(spark, [])
    assert near_dedup.near_duplicates(docs).count() == 0
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert suffix_dedup.cut_repeats(docs).count() == 0
    assert mixing.mix_sources(docs, (5, 2, 1), 1.5).count() == 0
    assert sharding.shard_documents(docs, 40).count() == 0
    assert simhash.fingerprint_texts(docs).count() == 0
    assert language.identify_language(docs, language.fit_language_model(docs)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs.selectExpr("*", "1 as toxic"))).count() == 0
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.pack(packing.tokenise(docs, vocabulary, 64), 64).count() == 0
    assert packing.pack_sequences(docs, vocabulary, 64).count() == 0
