"""Scores and groups against brute force or held-out rows."""

import math
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm.backoff_scores import BACKOFF, _chunk_scores, backoff_scores
from ledgerline.llm.components import connected_components
from ledgerline.llm.quality_kernel import (
    FEATURES,
    RIDGE,
    document_statistics,
    fourier_features,
    isotonic,
    quality_score,
    summed_up,
    train_quality,
)
from ledgerline.llm.simhash import DENSE, drop_near_duplicates, fingerprint, near_duplicates, near_fingerprints
from ledgerline.llm.toxicity import toxicity_score, train_toxicity
from ledgerline.llm.word_hash import BATCH, SEGMENT, word_hashes, words_of_texts


def _texts(n, seed, words="alpha beta gamma delta of the a to in and river stone".split(), most=40):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(1, most))) for _ in range(n)]


def test_word_hashes_follow_words():
    words = "The the  THE\nfox é é".split()
    hashes = word_hashes(" The the  THE\nfox é é ")
    assert len(hashes) == len(words) and len(set(hashes.tolist())) == 3
    long = "word another " * (SEGMENT // 8)
    assert len(word_hashes(long)) == len(long.split()) and len(set(word_hashes(long).tolist())) == 2
    assert len(word_hashes(None)) == 0


def test_words_of_texts_follow_single_texts():
    texts = [None, "", *_texts(3000, 10), " \n", "É é\tA a ", "word another " * (BATCH // 8), "x" * BATCH, "last"]
    hashes, numbers = words_of_texts(t if t is None else t.encode() for t in texts)
    single = [word_hashes(t) for t in texts]
    assert numbers.tolist() == [len(own) for own in single]
    assert (hashes == np.concatenate(single)).all()
    assert [len(part) for part in words_of_texts([])] == [0, 0]


def _plain_scores(texts, order):
    words = [(t or "").lower().split() for t in texts]
    grams = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total, size = sum(grams, Counter()), sum(map(len, words))
    for w, own in zip(words, grams):
        score = 0.0
        for i in range(len(w)):
            factor, n = 1.0, min(order, i + 1)
            while n > 1 and total[g := tuple(w[i - n + 1 : i + 1])] - own[g] == 0:
                factor, n = factor * BACKOFF, n - 1
            g = tuple(w[i - n + 1 : i + 1])
            if n > 1:
                score += math.log(factor * (total[g] - own[g]) / (total[g[:-1]] - own[g[:-1]]))
            else:
                score += math.log(factor * max(0.5, total[g] - own[g]) / (size - len(w)))
        yield score / len(w) if w else None


def test_backoff_scores_match_brute_force(spark):
    texts = _texts(60, 1) + [None, "", "unheard words only", "unheard of"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("chunk", F.lit("clash"))
    for order in (2, 3):
        rows = {r.doc_id: r.log_score for r in backoff_scores(docs, order, chunk_bytes=2000).collect()}
        for i, wanted in enumerate(_plain_scores(texts, order)):
            assert rows[i] is None if wanted is None else abs(rows[i] - wanted) < 1e-9


def test_backoff_scores_use_two_words_of_context(spark):
    texts = _texts(60, 8)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.log_score for r in backoff_scores(docs).collect()}
    assert all(abs(rows[i] - wanted) < 1e-9 for i, wanted in enumerate(_plain_scores(texts, 3)))


def test_backoff_scores_of_repeated_rows(spark):
    texts = _texts(20, 9) + ["stone and river and stone"] * 30
    rows = [(i if i < 20 else None, text) for i, text in enumerate(texts)]
    scored = backoff_scores(spark.createDataFrame(rows, "doc_id long, text string"), chunk_bytes=200).collect()
    found = sorted((r.doc_id is None, r.doc_id or 0, round(r.log_score, 9)) for r in scored)
    wanted = zip(rows, _plain_scores(texts, 3))
    assert found == sorted((i is None, i or 0, round(score, 9)) for (i, _), score in wanted)


def test_backoff_scores_write_little_between_steps(spark):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(200)) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def written():
        return {file: file.stat().st_size for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}

    before = written()
    assert backoff_scores(docs, chunk_bytes=1 << 20).agg(F.sum("n_words")).first()[0] == 400_000
    assert 0 < sum(size for file, size in written().items() if file not in before) < 28 * 400_000


def test_scoring_short_texts_takes_little_longer_than_one_long_text():
    texts, none = _texts(20_000, 11, most=12), np.empty(0, "u8")

    def seconds(texts):
        column, times = pa.chunked_array([pa.array(texts)]), []
        for _ in range(3):
            began = time.process_time()
            _chunk_scores(column, 3, none, none.astype(int), 10**6)
            times.append(time.process_time() - began)
        return min(times)

    assert seconds(texts) < 10 * seconds([" ".join(texts)])


def test_backoff_scores_of_nothing(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    texts = _texts(900, 2)
    toxic = [i for i in range(900) if i % 5 == 0]
    for i in toxic:  # made-up insults for the test
        texts[i] += " " + " ".join(rng.sample(["grubble!", "snorkface", "wazzock", "blorp"], 2))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(2000, None)], "doc_id long, text string")
    known = docs.where("doc_id % 5 = 0 and doc_id < 600").select("doc_id")
    model = train_toxicity(docs, known, 0.2)
    scores = dict(docs.select("doc_id", toxicity_score(F.col("text"), model)).collect())
    assert np.mean([(scores[i] >= 0.7) == (i % 5 == 0) for i in range(600, 900)]) > 0.98
    assert 0 <= scores[2000] < 0.7
    assert abs(train_toxicity(docs, known.limit(0), 0.2).score("x") - 0.2) < 1e-9


def test_quality_on_held_out_texts(spark):
    good, poor = _texts(300, 6), [t.upper().replace(" ", "!! ") for t in _texts(300, 7)]
    docs = spark.createDataFrame(list(enumerate(good + poor)) + [(1000, None)], "doc_id long, text string")
    labels = docs.where("doc_id % 2 = 0 and doc_id < 600").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    summaries = summed_up(docs)
    model = train_quality(summaries, labels)
    scores = dict(summaries.select("doc_id", quality_score(F.col("statistics"), model)).collect())
    assert np.mean([(scores[i] >= 0.5) == (i < 300) for i in range(1, 600, 2)]) > 0.95
    assert 0 <= scores[1000] <= 1
    x = fourier_features(np.array([document_statistics(text) for text in (good + poor)[::2]]))
    y = np.repeat([1.0, 0.0], 150)
    direct = np.linalg.solve(x.T @ x + RIDGE * len(y) * np.eye(FEATURES + 1), x.T @ y)
    assert np.allclose(x @ model.weights, x @ direct, atol=1e-6)
    assert train_quality(summaries, labels.limit(0)).calibrated(np.zeros(1))[0] == 0.5
    assert isotonic(np.array([1.0, 0, 2, 1]), np.array([1.0, 1, 1, 3])).tolist() == [0.5, 0.5, 1.25, 1.25]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 60)] + [(300, 300), (None, 5)]
    rows = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert rows == {i: 0 for i in range(1, 51)} | {100 + i: 100 for i in range(1, 60)}


def _groups(values):
    """Brute force: the smallest index reachable by steps of two bits or fewer."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= 2 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprint_of_majority_bits():
    text = "One two\tTHREE four"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four")]
    assert fingerprint(text) == hashes[0] & hashes[1]
    assert fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_near_fingerprints_even_in_dense_neighbourhoods(spark):
    rng = random.Random(8)
    center = rng.getrandbits(64)
    values = {center ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(12)}  # many share their other bits
    assert len(values) > 2 * DENSE
    values |= {rng.getrandbits(64) for _ in range(30)} | {center ^ (7 << 40), 0, 1 << 63, 3 << 62}
    values = sorted(values)
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    found = dict(connected_components(near_fingerprints(frame)).collect())
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    wanted = _groups(values)
    names = [found.get(s, s) for s in signed]
    assert len(set(zip(wanted, names))) == len(set(wanted)) == len(set(names))


def test_near_duplicate_documents(spark):
    long = " ".join(f"w{i % 97}x{i}" for i in range(3000))
    texts = [(1, long), (2, long + " end"), (3, long.upper()), (3, long.upper()), (4, "short one"), (5, None), (6, ""), (None, "short one")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (None, 4)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_every_group_stays_at_repeated_ids(spark):
    """Two texts that share an id, each also under another one."""
    x, y = (" ".join(f"{name}{i}" for i in range(200)) for name in "xy")
    rows = [(3, x), (5, y), (5, x), (9, y), (7, x + " end"), (7, "alone"), (7, "alone")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(3, x), (5, y), (7, "alone")]
