"""Very long texts, repeated rows and the pipeline's results."""

import os
import random
import time

import pytest

import corpus_pipeline
from tabrisk.llm import jobs, language, packing, simhash, toxicity


def _segments_by_hand(scores, start=0):
    """The best-scoring run, then those of what lies left and right of it."""
    best = max(((sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    total, a, b = best
    if total <= 0:
        return []
    return [*_segments_by_hand(scores[:a], start), (start + a, start + b), *_segments_by_hand(scores[b:], start + b)]


def test_segments_equal_their_definition_in_linear_time():
    rng = random.Random(1)
    for _ in range(400):
        scores = [rng.gauss(-0.2, 1) for _ in range(rng.randrange(25))]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == _segments_by_hand(scores)
    start = time.perf_counter()
    toxicity.maximal_segments([rng.choice([-0.1, -0.1, 0.15]) - i * 1e-9 for i in range(1_000_000)])
    assert time.perf_counter() - start < 20


def test_long_white_space_is_packed_with_the_usual_ids(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.splitext(jobs.default_vocabulary())[0] + ".json")
    texts = [" " * 1_000_000, "a" + " \n" * 9000 + "<|endoftext|>b", "\t" * 9_999 + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.tokenise(docs, jobs.default_vocabulary(), 2048, with_ids=True).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = [x for r in rows if r.doc_id == i for x in r.ids]
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 0]


def test_repeated_rows_each_keep_their_fingerprint(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    rows = simhash.fingerprint_texts(docs.repartition(3)).collect()
    assert sorted(r.doc_id for r in rows) == [1, 1, 2, 3]
    assert len({r.fingerprint for r in rows if r.doc_id < 3}) == 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in two languages told apart by their letters, with copies and texts without letters."""
    rng = random.Random(2)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=6)) for _ in range(60))

    rows = [(i, text("abcde" if i % 2 else "vwxyz"), "xy"[i % 2], f"s{i % 3}") for i in range(200)]
    rows += [(200 + i, rows[i][1].replace(" ", "  "), rows[i][2], "s0") for i in range(20)]
    rows += [(220 + i, rows[i][1] + " end", None, "s1") for i in range(20)]
    rows += [(240, None, "x", "s0"), (241, "12 34", "y", "s1"), (242, "", None, None)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_rows_without_a_language_go_and_others_stay_as_they_are(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = language.keep_identified(docs, language.fit_language_model(docs))
    assert kept.schema == docs.schema
    assert sorted(kept.collect()) == sorted(docs.where("doc_id < 240").collect())


def test_pipeline_packs_one_of_each_text(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    packed = {i for r in rows for i in r.doc_ids}
    assert packed <= set(range(200)) and len(packed) > 150
    assert all(len(r.ids) == sum(r.lengths) <= jobs.SEQUENCE_TOKENS for r in rows)
