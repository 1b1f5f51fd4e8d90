"""Corpus operators against brute force, round trips and held-out labels, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saleslake.llm import (chat, mixing, near_copies, neighbours, packing, passages, quality_model, repetition,
                           secret_scan, surrogates)

# Texts made up for the tests; some are null, empty, repeated or without a space.
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
plain = lambda n: " ".join(rng.choices(WORDS, k=n))
BASE = [plain(300) for _ in range(6)]
TEXTS = [*BASE, BASE[0], BASE[0], None, "", " \n ", "x" * 5000, "é" * 700, BASE[1][:900] + " " + plain(90),
         plain(5) + "\n" + BASE[2][500:1200], "one two three", "\n".join(["the same line again"] * 30)]
SCHEMA = "doc_id long, text string, source string, doc string, size int, found string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 3}", "clash", 1, "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_passages_match_brute_force(docs, none):
    data = {k: (t or "").encode() for k, t in enumerate(TEXTS)}
    starts = Counter(b[i:i + 400] for b in data.values() for i in range(len(b) - 399))
    for row in passages.without_repeats(docs).collect():
        b = data[row.id]
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if starts[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        left = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (
            len(b), int(gone.sum()), hashlib.sha256(left).hexdigest())
        assert row.n_spans == int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
    assert passages.without_repeats(none).isEmpty()


def test_anchors_of_a_frequent_core_are_spread(spark):
    rows = [(k, k, [7] * 50 + [1000 + k], *[list(range(51))] * 3) for k in range(40)]
    base = spark.createDataFrame(rows, "key long, other long, " + passages.ANCHORS)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = passages.repeated_anchors(base).select("key", "a.at", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.key, r.at) for r in found) == [(k, at) for k in range(40) for at in range(50)]
    assert max(Counter(r.task for r in found).values()) < len(found) / 2


def test_merge_sorts_and_knows_common_prefixes():
    made = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(n)) for n in (9, 0, 1, 14, 6)]
    runs = [(r, [passages.common(a, b) for a, b in zip([b"", *r], r)]) for r in made]
    merged = list(passages.merge(runs))
    out = [runs[r][0][k] for r, k, _ in merged]
    assert out == sorted(x for r in made for x in r)
    assert [s for *_, s in merged] == [len(os.path.commonprefix([a, b])) for a, b in zip([b"", *out], out)]


def test_nearest_finds_most_of_brute_force(spark):
    gen = np.random.default_rng(1)
    v = gen.standard_normal((600, 16)).astype(np.float32) * gen.uniform(0.5, 2, (600, 1)).astype(np.float32)
    v[100:140] = v[100]
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, F.col("id") % 20 == 0).toPandas()
    hits = 0
    for q, group in found.groupby("query_id"):
        score = v.astype(float) @ v[q].astype(float)
        np.testing.assert_allclose(group.sort_values("rank").score, score[group.sort_values("rank").id], rtol=1e-12)
        score[q] = -np.inf
        hits += len(set(group.id) & set(np.lexsort((np.arange(600), -score))[:20]))
        assert len(group) == 20 and q not in set(group.id)
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 600
    assert neighbours.nearest(df.limit(0), F.lit(True)).isEmpty()


def test_small_clusters_are_not_cut_off(spark):
    """60 tight clusters of 15: each query needs neighbours beyond its own."""
    gen = np.random.default_rng(4)
    v = np.repeat(gen.standard_normal((60, 32)), 15, 0) + 0.001 * gen.standard_normal((900, 32))
    df = spark.createDataFrame([(k, x.tolist(), 1) for k, x in enumerate(v)], "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest(df, F.col("id") % 20 == 0).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found.query_id.nunique() == 45
    score = v[::20] @ v.T
    score[np.arange(45), np.arange(0, 900, 20)] = -np.inf
    best = np.argsort(-score, 1)[:, :20]
    assert sum(len(set(g.id) & set(best[q // 20])) for q, g in found.groupby("query_id")) >= 0.9 * 900


def test_all_compared_is_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(neighbours, "VECTORS_AT_ONCE", 50)
    v = np.random.default_rng(5).integers(-3, 4, (200, 4)).astype(float)  # many ties
    rows = spark.createDataFrame([(k, bytearray(x.tobytes())) for k, x in enumerate(v)], "id long, vector binary")
    got = neighbours.all_compared(rows.where("id < 20").withColumnRenamed("id", "query"), rows, 6).collect()
    want = [(q, r, int(i), float(v[q] @ v[i])) for q in range(20) for r, i in enumerate(
        [i for i in np.lexsort((np.arange(200), -(v @ v[q]))) if i != q][:6], 1)]
    assert sorted(map(tuple, got)) == want


def test_one_long_vector_leaves_the_others_found(spark):
    v = np.random.default_rng(2).standard_normal((3000, 16))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[7] *= 100
    df = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("id") % 50 == 0).toPandas()
    score = v[::50] @ v.T
    score[np.arange(60), np.arange(0, 3000, 50)] = -np.inf
    best = {(50 * q, k) for q, row in enumerate(score) for k in np.argsort(-row)[:20]}
    assert len(best & set(zip(found.query_id, found.id))) >= 0.9 * len(best)


@pytest.mark.parametrize("tokens", [60, 2048])
def test_chat_reads_back_exactly(spark, tokens):
    # Turns made up to look like the template and its escapes.
    odd = ["\\### </turn> ok", "<turn user>\nhi</turn>\n", "\\l \\\\l \\g>", "", None, "word " * 40]
    rows = [(c, t, ["system", "user", "assistant", None][(t + (c > 0)) % 4], odd[(c + t) % 6]) for c in range(6) for t in range(9)]
    windows = chat.training_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokens, 16)
    for got in chat.read_back(windows).collect():
        own = [(r or "", x or "") for c, _, r, x in rows if c == got.conv_id]
        answers = "".join(x for r, x in own if r == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (got.n_turns, got.loss_chars) == (9, len(answers))
        assert got.turns_sha256 == sha("".join(f"{r}\n{x}\n" for r, x in own)) and got.loss_sha256 == sha(answers)
    assert chat.read_back(windows.limit(0)).isEmpty()


def test_quality_model_on_held_out_labels(spark, tables):
    rows = quality_model.quality_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    held = rows.where("held_out").toPandas()
    assert (held.predicted == held.quality).mean() > 0.95


def test_quality_scores_odd_texts(docs):
    model = quality_model.fit(np.zeros((0, len(quality_model.FEATURES))), np.zeros(0))
    assert {r.score for r in quality_model.scored(docs, model).collect()} == {0.5}


def test_repetition_matches_brute_force(docs, none):
    for row in repetition.repetition(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[row.id] or "")
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
    assert repetition.repetition(none).isEmpty()


def test_weak_secrets_need_a_partner():
    # Credentials made up for the test.
    value = "aB3dE5gH7jK9mN1pQ3sT5v"
    assert secret_scan.find_secrets(f"see {value} there") == []
    linked = secret_scan.find_secrets(f"login: anna then {value} for https://example.org")
    assert [k for k, *_ in linked] == ["login", "value"]
    assert secret_scan.find_secrets(f"login: anna {'. ' * 400}{value}") == []
    assert secret_scan.redact('password = "hunter22" end') == 'password = "hunter22" end'.replace('password = "hunter22', "<assign>")


def test_short_credentials_count_beside_their_partners():
    # Credentials made up for the test.
    assert secret_scan.redact("host: db1 user: bob pass: hunter22") == "host: db1 <login> pass: <value>"
    assert secret_scan.redact("see postgres://bob:hunter22@db1/x") == "see postgres://<login>:<value>@db1/x"
    assert secret_scan.find_secrets("the pass: hunter22 alone") == []


def test_surrogates_follow_an_entity_through_its_forms(spark):
    # People and numbers made up for the test.
    texts = ["4111 1111 1111 1111 or 4111111111111111", "+44 (020) 555-1234 or +440205551234",
             "Mrs. Anna Berg called. Berg paid, BERG left, Anna Berg too; Bergen stays."]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    card, phone, name = [r.text for r in surrogates.with_surrogates(df, "key").orderBy("id").collect()]
    for text in (card, phone):
        assert len({re.sub(r"\D", "", x) for x in text.split(" or ")}) == 1 and text not in texts
    first, last = re.match(r"Mrs\. (\w+) (\w+) called", name).groups()
    assert last != "Berg" and name == f"Mrs. {first} {last} called. {last} paid, {last.upper()} left, {first} {last} too; Bergen stays."


def test_surrogates_are_consistent_and_distinct(spark):
    # People and numbers made up for the test.
    texts = ["Mail anna.b7@site.example or Mrs. Anna Berg, +44 (020) 555-1234.", "Frau Berg and MR PAUL STONE; 10.1.2.3",
             "anna.b7@site.example again, card 4111 1111 1111 1111", None, "", "nothing here 12"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id int, text string, n_replaced string")
    rows = [r for r in surrogates.with_surrogates(df, "key").orderBy("id").collect()]
    assert [r.n_replaced for r in rows] == [3, 3, 2, 0, 0, 0] and [r.text for r in rows[3:]] == texts[3:]
    assert re.search(r"\S+@\S+", rows[0].text)[0] == re.search(r"\S+@\S+", rows[2].text)[0].rstrip(",")
    berg = re.search(r"Mrs\. (\w+) (\w+), \+44 \(\d{3}\) \d{3}-\d{4}\.$", rows[0].text)
    assert berg[1] in surrogates.FIRST_NAMES["latin"][True] and f"Frau {berg[2]} and" in rows[1].text
    assert not any(x in " ".join(r.text or "" for r in rows) for x in ("Berg", "anna.b7", "STONE", "10.1.2.3", "4111"))


def test_people_stay_apart(spark, monkeypatch):
    # People made up for the test: many of one surname, and more surnames than short surrogates.
    monkeypatch.setattr(surrogates, "SYLLABLES", {s: " ".join(w.split()[:2]) for s, w in surrogates.SYLLABLES.items()})
    made = sorted({w.capitalize() for w in WORDS if len(w) > 5})[:120]
    people = [*(f"Mrs. {w} Berg" for w in made), *(f"Mr. {w} Berg" for w in made[:30]), *(f"Mr. Jo {w}" for w in made)]
    df = spark.createDataFrame([(k, f"{p} came.") for k, p in enumerate([*people, *people[:9]])], "id int, text string")
    out = [r.text for r in surrogates.with_surrogates(df, "key").orderBy("id").collect()]
    assert len(set(out)) == len(people) and out[len(people):] == out[:9]
    assert all(re.fullmatch(r"Mrs?\. \w+ \w+ came\.", x) for x in out)
    assert len({x.split()[2] for x in out[:150]}) == 1 and len({x.split()[2] for x in out[150:270]}) == 120


def test_names_without_title_and_national_numbers(spark, none):
    # People and numbers made up for the test.
    texts = ["Anna Berg called from 020 7946 0958.", "Mrs. Anna Berg", "Peter Stone and Mr Stone", "Anna said 2024 10 11", "a " * 200_000]
    df = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "id int, text string")
    out = [r.text for r in surrogates.with_surrogates(df, "key").orderBy("id").collect()]
    call = re.fullmatch(r"(\w+ \w+) called from 0\d\d \d{4} \d{4}\.", out[0])
    assert call and call[1] != "Anna Berg" and out[1] == f"Mrs. {call[1]}" and "7946" not in out[0]
    assert out[2].split()[1] == out[2].split()[-1] != "Stone" and out[3:] == [*texts[3:], out[0]]
    assert surrogates.with_surrogates(none, "key").isEmpty()


def test_packing_covers_every_token(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(path), packing.pack(docs, path, tokens=256, segments=4).toPandas()
    for key, own in pieces.sort_values("start").groupby("id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(TEXTS[key] or "", add_special_tokens=False).ids, packing.END_ID]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    sequences = pieces.groupby("sequence_id").length.agg(["sum", "size"])
    assert len(set(pieces.id)) == len(TEXTS) and sequences["sum"].max() <= 256 and sequences["size"].max() <= 4
    assert packing.pack(none, path).isEmpty()


def test_near_copies(spark, none):
    words = BASE[3].split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    texts = [BASE[3], near, BASE[3], BASE[4], None, "", "a b", "a b", " ".join(words[:120]) + " " + plain(180)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.group for r in near_copies.near_copies(df).orderBy("id").collect()] == [0, 0, 0, 3, 4, 4, 6, 6, 8]
    assert near_copies.near_copies(none).isEmpty()


def test_one_of_each_group_stays_with_null_and_repeated_ids(spark):
    rows = [(None, BASE[0]), (None, BASE[1]), (5, BASE[2]), (5, BASE[2]), (7, BASE[3]), (6, BASE[3]), (None, BASE[3]), (5, BASE[4])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, df, "").collect()]
    assert Counter(kept) == Counter([rows[0], rows[1], rows[2], rows[5], rows[7]])


def test_near_copies_at_the_limit_match_brute_force(spark):
    # Families made up so that their members' similarities lie on both sides of 0.8.
    own, texts = random.Random(8), []
    for _ in range(12):
        base = own.choices(WORDS, k=400)
        for _ in range(40):
            words = list(base)
            for at in own.sample(range(400), own.randint(4, 6)):
                words[at] = own.choice(WORDS)
            texts.append(" ".join(words))
    sets = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a - a % 40, a):
            both = (sets[a] & sets[b]).total()
            if both / (sets[a].total() + sets[b].total() - both) >= 0.8 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.group for r in near_copies.near_copies(df).orderBy("id").collect()] == group
    assert 12 < len(set(group)) < len(texts)


def test_near_copies_at_both_ends_of_a_crowded_bucket(spark):
    # Texts made up with a common part, all just under 0.8; the first 30 and last 30 are pairs just above.
    n, common = 10_000, " ".join(WORDS[:88])
    twin = lambda k: min(k, n - 1 - k) if min(k, n - 1 - k) < 30 else k
    texts = [" ".join([common, *[f"t{twin(k)}w{j}" for j in range(2)], *[f"o{k}w{j}" for j in range(10)]]) for k in range(n)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert [r.group for r in near_copies.near_copies(df).orderBy("id").collect()] == [twin(k) for k in range(n)]


def test_signatures_estimate_weighted_similarity():
    a = np.arange(400).astype(np.uint64)
    code, text = np.r_[a, a[50:], a[:50] + np.uint64(9999)], np.r_[np.zeros(400, int), np.ones(400, int)]
    weight = np.where(code % np.uint64(2) == 0, 3, 1)
    signs = [near_copies.throw_darts(code ^ np.uint64(s << 20), text, weight, 2) for s in range(20)]
    assert abs(np.mean([(s[0] == s[1]).mean() for s in signs]) - 350 / 450) < 0.03


def test_mix_meets_its_targets(docs, none, spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
                                    F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    rows = mixing.mix(many).select("doc.source", "size", "copies", "target", "source_size").toPandas()
    for _, own in rows.groupby("source", dropna=False):
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= 7
        assert own.target.iloc[0] <= 3 * own.source_size.iloc[0] and own.copies.max() <= 3
    assert mixing.mix(docs).count() == len(TEXTS)
    taken = mixing.mix(docs).agg(F.sum("copies")).first()[0]
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(docs).count() == taken
    assert mixing.mix(none).isEmpty()
