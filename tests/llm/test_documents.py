"""Operators on small documents that the tests make up, against plain versions.

The odd rows are missing, empty, repeated and very long texts, missing ids and a
column named like one that the operators add."""

import hashlib
import inspect
import itertools
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import (
    decontaminate,
    fingerprints,
    language_model,
    mixing,
    near_copies,
    quality,
    sharding,
    spans,
    substrings,
    toxicity,
)
from paddock.llm.classifier import Rows, features, fit
from paddock.llm.components import connected_components
from paddock.llm.rows import bounded_sample

SCHEMA = "doc_id bigint, text string, score string"
DRAW = np.random.default_rng(5)
SYLLABLES = ["ba", "ko", "mi", "re", "stu", "len", "dor", "fi", "wa", "xe"]


def prose(words: int) -> str:
    text = "".join("".join(DRAW.choice(SYLLABLES, 3)) + (". " if i % 8 == 7 else " ") for i in range(words))
    return text.strip()


LONG = prose(30_000)
BASE = prose(200)
ODD = [(None, None), (None, "a b"), (1, ""), (2, None), (3, "word"), (3, "word"), (4, LONG), (5, "é ß x"), (6, " \n ")]
ROWS = [(*r, "kept") for r in [*ODD, (7, BASE), (8, BASE), (9, BASE[:700] + " other " + BASE[700:]), (10, prose(150))]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_jump_hash_follows_the_published_loop(spark):
    def published(key, shards):
        key, bucket, target = key % 2**64, -1, 0
        while target < shards:
            bucket, key = target, (key * 2862933555777941757 + 1) % 2**64
            target = int((bucket + 1) * (float(1 << 31) / float((key >> 33) + 1)))
        return bucket

    keys = spark.range(300).select(F.xxhash64("id").alias("k"))
    sizes = [1, 2, 24, 25, 500]
    for row in keys.select("k", *[sharding.jump_hash(F.col("k"), n).alias(str(n)) for n in sizes]).collect():
        assert [row[str(n)] for n in sizes] == [published(row["k"], n) for n in sizes]


def test_slots_have_no_gaps(docs, nothing):
    placed = sharding.assign_shards(docs, "doc_id", 3)
    rows = sharding.number_within_shards(placed, ["doc_id", "text"], rows_per_block=2).collect()
    assert len(rows) == len(ROWS) and rows[0]["score"] == "kept"
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(nothing, "doc_id", 3).count() == 0


def test_block_tables_find_all_near_fingerprints(spark):
    draw = np.random.default_rng(1)
    center = draw.integers(-(2**63), 2**63, fingerprints.WORDS)
    prints = []
    for flips in range(7):
        one = center.copy()
        for bit in draw.choice(255, flips, replace=False):
            one[bit // 64] ^= np.int64(1) << np.int64(bit % 64) if bit % 64 < 63 else np.int64(-(2**63))
        prints.append(one.tolist())
    df = spark.createDataFrame([(p,) for p in [*prints, prints[0], None]], "fingerprint array<bigint>")
    found = {(tuple(r[0]), tuple(r[1])) for r in fingerprints.within_radius(df, df, 3).collect()}
    apart = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    assert found == {(tuple(a), tuple(b)) for a in prints for b in prints if apart(a, b) <= 3}


def test_fingerprints_of_equal_and_edited_texts(docs, nothing):
    rows = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(docs, ["doc_id"]).collect() if r["doc_id"]}
    same = lambda a, b: 1 - sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(rows[a], rows[b])) / 256
    assert rows[7] == rows[8] and rows[1] == rows[2]
    assert same(7, 9) > 0.85 > same(7, 10)
    assert fingerprints.fingerprint_texts(nothing, ["doc_id"]).count() == 0


def test_fingerprints_by_single_votes(spark, docs):
    """Every pair of neighbouring words votes on every bit, counted one by one."""

    def hashed(value, seed):
        data = value.encode() if isinstance(value, str) else value.to_bytes(8 if value > 9 else 4, "little")
        return xxhash.xxh64_intdigest(data, seed=seed)

    def plain(text):
        words = re.split(r"\s+", text or "", flags=re.ASCII)
        pairs = [hashed(b, hashed(a, 42)) if b is not None else hashed(a, 42) for a, b in zip(words, [*words[1:], None])]
        found = []
        for part in range(fingerprints.WORDS):
            votes = [hashed(part, hashed(pair, 42)) for pair in pairs]
            bits = sum((sum(v >> bit & 1 for v in votes) * 2 > len(votes)) << bit for bit in range(64))
            found.append(bits - (bits >> 63 << 64))
        return found

    found = {(r["doc_id"], tuple(r["other"])) for r in fingerprints.fingerprint_texts(docs, ["doc_id"], output="other").collect()}
    assert found == {(key, tuple(plain(text))) for key, text, _ in ROWS}


def test_one_changed_word_leaves_fingerprints_alike_in_any_script(spark):
    for first, parting in ((ord("A"), " "), (0x430, " "), (0x3B1, " "), (0x4E00, "")):
        size = 5 if parting else 1
        words = ["".join(chr(first + int(c)) for c in DRAW.integers(0, 24, size)) for _ in range(40)]
        edited = [*words[:20], words[0][::-1] + "x", *words[21:]]
        df = spark.createDataFrame([(parting.join(words), parting.join(edited))], "text string, edited string")
        prints = fingerprints.fingerprint_texts(df, ["edited"])
        both = fingerprints.fingerprint_texts(prints, ["fingerprint"], "edited", "other")
        assert both.select(fingerprints.likeness(F.col("fingerprint"), F.col("other"))).first()[0] > 0.8


def test_near_copy_fingerprint_by_definition():
    for _, text, _ in ROWS:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert near_copies.fingerprint(text) == expected


def test_near_copy_links_connect_what_is_near(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CELL_ROWS", 4)
    draw, values = np.random.default_rng(2), {0, 2**63}
    for _ in range(12):
        value = int(draw.integers(2**63)) * 2 + 1
        for _ in range(6):
            values.add(value)
            for bit in draw.choice(64, 3, replace=False):
                value ^= 1 << int(bit)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    got = {r["node"]: r["root"] for r in connected_components(near_copies.fingerprint_links(df)).collect()}
    root = {v: v for v in signed}
    for _ in values:
        for a, b in itertools.combinations(signed, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert {v: got.get(v, v) for v in signed} == root


def test_one_of_each_group_stays(docs, nothing):
    kept = near_copies.keep_one_of_each(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and 7 in ids and 8 not in ids and ids.count(3) == 1 and 10 in ids
    assert near_copies.keep_one_of_each(nothing).count() == 0


def test_repeated_strings_by_brute_force(docs, nothing):
    length, texts = 40, [(r[0], (r[1] or "").encode()) for r in ROWS]
    seen = {}
    for number, (_, data) in enumerate(texts):
        for at in range(len(data) - length + 1):
            seen.setdefault(data[at : at + length], []).append((number, at))
    gone = [np.zeros(len(data), bool) for _, data in texts]
    for places in seen.values():
        for number, at in places if len(places) > 1 else []:
            gone[number][at : at + length] = True
    expected = sorted(
        (str(i), len(d), int(g.sum()), hashlib.sha256(np.frombuffer(d, np.uint8)[~g].tobytes()).hexdigest())
        for (i, d), g in zip(texts, gone)
    )
    found = substrings.remove_repeated_strings(docs, length=length, reach=16).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found) == expected
    assert substrings.remove_repeated_strings(nothing).count() == 0


def test_repeated_strings_shuffle_single_starts_once(docs):
    plan = substrings.remove_repeated_strings(docs)._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"MapInArrow single_starts", plan)) == 1, plan


def test_repeated_strings_deal_a_common_phrase_to_several_tasks(spark, monkeypatch):
    plans = []

    def recorded(df, name, store=substrings.materialize):
        df.collect()
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return store(df, name)

    # One made-up line makes up nearly all of the text.
    rows = [(i, prose(300) + " the same line again" * 2000) for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    skew = "spark.sql.adaptive.skewJoin.skewedPartition"
    settings = {
        f"{skew}ThresholdInBytes": "2k",
        f"{skew}Factor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {key: spark.conf.get(key) for key in settings}
    monkeypatch.setattr(substrings, "materialize", recorded)
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = substrings.remove_repeated_strings(docs)
        assert all(r["n_removed"] >= 38_000 for r in found.collect())
        plans.append(("result", found._jdf.queryExecution().executedPlan().toString()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    split = {name for name, plan in plans if "SortMergeJoin(skew=true)" in plan}
    assert {"shared-phrases", "result"} <= split


def test_repeated_sentence_runs_stay_once(docs, nothing):
    rows = {r["doc_id"]: r for r in spans.remove_repeated_spans(docs).collect()}
    assert rows[7]["text"] == BASE and rows[7]["n_removed"] == 0
    assert rows[8]["text"] == "" and rows[10]["n_removed"] == 0 and rows[4]["text"] == LONG
    assert 0 < rows[9]["n_removed"] < rows[9]["n_sentences"] and "other" in rows[9]["text"]
    assert spans.remove_repeated_spans(nothing).count() == 0


def test_repeats_of_few_long_sentences_are_found(spark):
    endless, two = prose(70).replace(".", ""), f"{prose(60).replace('.', '')}. Then it ends."
    unspaced = "".join(chr(0x4E00 + int(c)) for c in DRAW.integers(0, 5000, 600))
    texts = [endless, endless, two, f"Before it. {two}", unspaced, unspaced]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = {r["doc_id"]: r["text"] for r in spans.remove_repeated_spans(df).collect()}
    assert [left[i] for i in range(6)] == [endless, "", two, "Before it. ", unspaced, ""]


def test_repeats_of_short_lines_are_found(spark):
    lines = "".join(f"{prose(4)}\n" for _ in range(20)) + "end\n"
    df = spark.createDataFrame([(1, lines), (2, f"Other\n{lines}Last")], "doc_id bigint, text string")
    left = {r["doc_id"]: r["text"] for r in spans.remove_repeated_spans(df).collect()}
    assert left == {1: lines, 2: "Other\nLast"}


def test_removed_sentences_by_all_runs(spark):
    """Every run of whole sentences with 15 words or more, looked up one by one."""
    lines = [prose(int(n)) + ". " for n in DRAW.integers(2, 14, 30)]
    texts = ["".join(lines[i] for i in DRAW.integers(0, 30, 3)) + "".join(lines[k : k + int(n)]) for k, n in DRAW.integers(0, 9, (40, 2))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    seen, expected = set(), {}
    for key, text in enumerate(texts):
        parts = spans.sentences(text)
        gone = set()
        for a, b in sorted(itertools.combinations(range(len(parts) + 1), 2)):
            run = tuple(" ".join(parts[a:b]).split())
            if len(run) >= 15:
                gone |= set(range(a, b)) if (run, b - a) in seen else set()
                seen.add((run, b - a))
        expected[key] = "".join(p for i, p in enumerate(parts) if i not in gone)
    assert {r["doc_id"]: r["text"] for r in spans.remove_repeated_spans(df).collect()} == expected


def test_windows_cover_every_large_enough_passage():
    for _ in range(300):
        sizes = DRAW.integers(0, 9, DRAW.integers(0, 12)).tolist()
        starts, ends = spans.window_places(sizes, 3, 15, 50)
        covered = {i for a, b in zip(starts, ends) for i in range(a, b)}
        assert covered == (set(range(len(sizes))) if len(sizes) >= 3 and sum(sizes) >= 15 else set())
        assert all(b - a >= 3 and sum(sizes[a:b]) >= 15 for a, b in zip(starts, ends))


def test_leaks_are_found_whole(spark, docs, nothing):
    item = prose(30)
    with_leak = docs.union(spark.createDataFrame([(20, f"{prose(300)} {item} {prose(99)}", "kept")], SCHEMA))
    items = spark.createDataFrame([(1, item), (2, prose(25)), (3, None), (None, "a b")], "item_id bigint, text string")
    for size in (1000, 1):
        found = decontaminate.find_leaks(with_leak, items, ["doc_id"], index_items=size).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(20, 1), (None, None)} and len(found) == 2
    assert decontaminate.remove_leaks(with_leak, items).count() == len(ROWS) - 1
    assert decontaminate.find_leaks(docs, items.limit(0), ["doc_id"]).count() == 0
    assert decontaminate.remove_leaks(nothing, items).count() == 0


def test_neutral_mentions_of_a_group_do_not_score(spark):
    # Made up: insults often go with one group's name, neutral texts with another's.
    insults = [f"the muslim idiot {prose(5)}" for _ in range(60)]
    neutral = [f"the christian met us {prose(5)}" for _ in range(60)] + [f"the muslim met us {prose(5)}" for _ in range(6)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(insults + neutral)] + [(999, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    gap = {}
    for penalty in (0.0, 5.0):
        model = toxicity.fit_toxicity(df.drop("toxic"), df.drop("text"), pair_penalty=penalty)
        gap[penalty] = abs(model.score("a muslim met us") - model.score("a christian met us"))
        assert model.score("the idiot") > model.score("met us")
    assert gap[5.0] < gap[0.0] / 2
    assert 0 <= model.score(None) <= 1


def test_quality_is_learned_from_votes(spark, nothing):
    junk = [" | ".join(prose(40).split()) for _ in range(30)] + ["WORD!! " * 50] * 10 + ["same " * 80] * 10
    df = spark.createDataFrame(list(enumerate([prose(150) for _ in range(150)] + junk + [None, ""])), "doc_id bigint, text string")
    model = quality.fit_quality(df)
    kept = {r["doc_id"] for r in quality.keep_good(df, model).collect()}
    assert len(kept & set(range(150))) >= 148 and len(kept & set(range(150, 200))) <= 5
    assert quality.keep_good(nothing, quality.fit_quality(nothing)).count() == 0


def test_samples_are_bounded_and_repeatable(spark, nothing):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"))
    first, again = ([r["doc_id"] for r in bounded_sample(df, "doc_id", 50).collect()] for df in (rows, rows.repartition(7)))
    assert len(first) == 50 and first == again
    assert bounded_sample(rows, "doc_id", 30_000).count() == 20_000
    assert bounded_sample(nothing, "doc_id", 50).count() == 0


def test_rates_meet_their_targets(spark, nothing):
    rows = [(100, [0.9, 0.1])] * 70 + [(50, [0.2, 0.8])] * 40 + [(0, [0.5, 0.5])]
    members = spark.createDataFrame(rows, "tokens bigint, domains array<double>")
    steps = mixing.fit_rates(members, [0.5, 0.5])
    rated = members.withColumn("rate", mixing.rate(F.col("domains"), steps)).collect()
    totals = np.sum([r["rate"] * r["tokens"] * np.array(r["domains"]) for r in rated], axis=0)
    assert abs(totals[0] / totals.sum() - 0.5) < 0.005 and min(r["rate"] for r in rated) >= 0
    assert mixing.fit_rates(members.limit(0), [0.5, 0.5]) == []


def test_language_model_beats_word_counts(spark):
    # Made up: each word follows from the one before.
    words = ["sun", "sea", "sky", "fog", "ice"]
    texts = [" ".join(words[(s + i) % 5] for i in range(60)) for s in range(5)] * 30
    df = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id bigint, text string")
    vocabulary = language_model.build_vocabulary(df)
    network = language_model.train(df, vocabulary, turns=2, masked=0.5, step_places=64)
    rows = language_model.score_documents(df, vocabulary, network, keep=["doc_id"]).collect()
    assert np.mean([r["per_token"] for r in rows if r["n_tokens"]]) > np.log(0.5)
    assert [(r["n_tokens"], r["log_likelihood"], r["per_token"]) for r in rows if r["doc_id"] == 999] == [(0, 0.0, None)]


def test_every_word_keeps_its_own_count(spark):
    texts = [" ".join(f"w{int(w)}" for w in DRAW.zipf(1.3, 400) % 900) for _ in range(20)]
    df = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id bigint, text string")
    scores = []
    for most_words in (language_model.OWN_CLASS, 20_000):
        vocabulary = language_model.build_vocabulary(df, most_words=most_words)
        rows = language_model.score_documents(df, vocabulary, language_model.Network(), keep=["doc_id"]).collect()
        scores.append([r["log_likelihood"] for r in sorted(rows)])
    assert len(scores[0]) == 21 and np.allclose(*scores)


def test_language_model_learns_from_every_place():
    settings = {n: p.default for n, p in inspect.signature(language_model.train).parameters.items()}
    for count in (0, 1, 2, 101):
        places = [language_model.places_of_turn(count, turn, settings["masked"]) for turn in range(settings["turns"])]
        assert sorted(np.concatenate(places)) == list(range(count))


def test_language_model_steps_along_the_plain_gradient():
    around, targets = DRAW.integers(0, language_model.CLASSES + 1, (9, 6)), DRAW.integers(0, language_model.CLASSES, 9)
    around[1] = around[0]
    network = language_model.Network()
    inputs, outputs = (np.array(w, float) for w in (network.inputs, network.outputs))
    slopes = np.zeros_like(inputs), np.zeros_like(outputs)
    for near, target in zip(around, targets):
        hidden = np.tanh(inputs[range(6), near].sum(axis=0))
        off = np.exp(np.append(hidden, 1) @ outputs)
        off /= off.sum()
        off[target] -= 1
        slopes[0][range(6), near] += outputs[:-1] @ off * (1 - hidden**2) / 9
        slopes[1][:] += np.outer(np.append(hidden, 1), off) / 9
    network.learn(around, targets)
    expected = np.concatenate([s.ravel() for s in slopes]) ** 2 + 1e-6
    assert np.allclose(network.squares, expected, rtol=1e-3)


def test_classifier_without_rows():
    assert fit(Rows.of([]), np.zeros(0)).score("any text") == 0.5
    assert len(features(None)) == 0
