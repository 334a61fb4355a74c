"""The corpus operators against brute force, round trips and held-out rows, on texts made up here."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cofollow.llm import (
    chat_format, components, decontamination, fingerprints, licenses, mixing, near_duplicates, personal_data, quality,
    toxicity, web_archives,
)
from cofollow.llm.staging import start_run
from cofollow.llm.text_features import text_features

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "só") for b in ("n", "la", "s", "rt", "ve", "é")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def edited(text, seed, changes):
    words, r = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture()
def folder(spark):
    return start_run(spark, "test")


def test_components_of_chains_and_stars(spark, folder):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long"), folder, "c").collect()
    got = {r.node: r.component for r in rows}
    assert len(rows) == len(got)
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}, 200: 200, 201: 200}


def test_near_duplicates_equal_brute_force(spark, folder):
    texts = {}
    for family in range(12):
        base = prose(family, 120)
        for copy in range(8):
            texts[len(texts) * 3 + 5] = edited(base, family * 100 + copy, copy)
    texts |= {1: "", 2: None, 3: " \t\n", 4: "Only three words", 6: "only  THREE words", 7: "x" * 50_000, 8: prose(99, 30_000)}
    rows = [(i, t, "other") for i, t in texts.items()] + [(None, texts[5], "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates.near_duplicates(docs, folder).collect()

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        (i, len(sets[i]), label[i], label[i] == i) for i in texts
    }
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0), start_run(spark, "empty")).count() == 0


def test_benchmark_matches_equal_brute_force(spark, folder):
    items = {1: prose(1, 30), 2: "Ärger, NOW!", 3: prose(3, 12), 4: "", 5: None, 20: prose(1, 15)}
    docs = {
        1: prose(50, 80) + ". " + items[1] + "! " + prose(51, 40), 2: " ".join(items[1].split()[:9]), 3: "so ärger now", 4: "so Ärger-now, ärger",
        5: None, 6: "", 7: items[3].upper().replace("É", "é").replace("Ó", "ó") * 2, 8: prose(60, 20_000),
    }
    got = decontamination.benchmark_matches(
        spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, item_id int"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"), folder,
    ).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = {}
    for i, text in docs.items():
        w, hit, found = words(text), set(), set()
        for item, t in items.items():
            v = words(t)
            for window in {tuple(v[j : j + 10]) for j in range(max(1, len(v) - 9))} if v else ():
                for j in range(len(w) - len(window) + 1):
                    if tuple(w[j : j + len(window)]) == window:
                        hit |= set(range(j, j + len(window)))
                        found.add(str(item))
        if hit:
            want[i] = (len(hit), found)
    assert {r.doc_id: (r.n_hit, set(r["items"])) for r in got} == want and {1, 4, 7} <= set(want)


def test_benchmark_matches_capital_sigma_before_any_break(spark, folder):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.ΑΒ"), (2, "ΟΔΟΣ ΑΒ"), (3, "ΟΔΟΣ ΑΓ")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ΟΔΟΣ ΑΒ")], "item_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_matches(docs, items, folder).collect()} == {1, 2}


def test_pipeline_drops_rows_and_not_ids(spark, tmp_path):
    passage = prose(70, 20)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    same, other, clean = prose(71, 60), prose(72, 60), prose(73, 60)
    leak = f"{prose(74, 30)} {passage} {prose(75, 30)}"
    rows = [(7, same), (7, same), (3, same), (None, same), (7, other), (None, clean), (None, clean), (9, leak), (None, leak + " x"), (9, prose(76, 60)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert {tuple(r) for r in single.collect()} == {(3, same), (7, other), (None, clean), (9, leak), (9, rows[9][1]), (None, None)} and single.count() == 6
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(repr(r) for r in rows if passage not in (r[1] or ""))


def test_fingerprints_share_a_gram_for_every_long_common_span(spark):
    span = prose(7, 12)
    rows = [(i, f"{prose(i, 30)} {span} {prose(i + 500, 25)}") for i in range(20)] + [(90, None), (91, ""), (92, "one two"), (93, "one two")]
    marked = fingerprints.fingerprint_texts(spark.createDataFrame(rows, "id long, text string"), "text")
    got = {r.id: (r.fingerprint_hashes, r.fingerprint_positions) for r in marked.collect()}
    common = set.intersection(*(set(got[i][0]) for i in range(20)))
    assert common and all(got[i][1] == sorted(got[i][1]) for i in range(20))
    assert got[90] == got[91] == ([], []) and got[92] == got[93] and len(got[92][0]) == 1


def test_personal_data_equals_plain_patterns_and_is_redacted(spark, folder):
    # Made-up addresses and numbers.
    texts = [
        "a@b.c_d@e.f x.y@z.q-1.. @a.b a@b", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
        "+1 (555) 123-4567) +123 ++49 30 123456 -", None, "", "é😀 mail bob@x.org 😀", "1" * 3000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_spans(docs, folder).withColumn("clean", personal_data.redacted("text", "spans"))
    got = {r.doc_id: r for r in found.collect()}
    assert [s.value for s in got[0].base] == ["a@b.c", "_d@e.f", "x.y@z.q-1"]
    assert [(s.start, s.end) for s in got[1].base] == [(0, 7), (8, 15), (26, 38)]
    assert [s.value for s in got[2].base] == ["4111 1111 1111 1111"]
    assert [s.kind for s in got[3].base] == ["phone", "phone"]
    assert got[4].clean == got[5].clean == "" and not got[7].base
    assert got[6].clean == "é😀 mail [EMAIL] 😀"


def test_loosely_written_personal_data_is_found(spark, folder):
    # Made-up addresses and numbers. Most documents hold loose ones, which must not count as wrong.
    loose = {"email": ["ann.lee (at) mail{}.org", "bob [at] host{} [dot] net", "eve at host{} dot com"], "phone": ["(415) 555-01{}", "030 5550 01{}", "415-555-01{}"],
             "card": ["4111.1111.1111.1111"], "ip": ["192[.]0[.]2[.]{}"]}
    wrong = ["order no. 41555501{}", "on 2024-03-{} we", "version 10.20.300.4{}", "4111.1111.1111.11{}"]
    rows, want = [], {}
    for i in range(400):
        kind = ["email", "phone", "phone", "card", "ip"][i % 5]
        value = loose[kind][i % len(loose[kind])].format(10 + i % 18)
        rows.append((i, f"{prose(i, 9)} {value} {prose(i + 900, 9)}"))
        want[i] = [(kind, value)]
    for i in range(400, 500):
        rows.append((i, f"{prose(i, 9)} {wrong[i % 4].format(12 + i % 16)} {prose(i, 5)}"))
        want[i] = []
    rows += [(i, f"{prose(i, 9)} x{i}@mail.org {prose(i, 4)} +1 (415) 555-0{i} {prose(i, 4)} 4111 1111 1111 1111 {prose(i, 3)} 192.0.2.7") for i in range(500, 600)]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"), folder).where("doc_id < 500")
    assert {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()} == want


def test_personal_data_is_learned_from_all_documents(spark, folder):
    # Made-up addresses. Only the last documents in the order of their ids' hashes hold any.
    order = [r.id for r in spark.range(20_400).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "nothing here") for i in order[:-400]]
    rows += [(i, f"{prose(i, 5)} x{i}@mail.org {prose(i, 4)} +1 (415) 555-0{100 + i % 800} {prose(i, 3)}") for i in order[-400:-100]]
    rows += [(i, f"{prose(i, 9)} ann.lee (at) mail{i}.org {prose(i, 9)}") for i in order[-100:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.personal_spans(docs, folder).where(F.col("text").contains("(at)")).collect()
    assert {r.doc_id: [s.value for s in r.spans] for r in found} == {i: [f"ann.lee (at) mail{i}.org"] for i in order[-100:]}


def test_chats_survive_the_round_trip(spark):
    vocabulary = chat_format.default_vocabulary()
    # Made-up turns; some try to close a turn or to look like an escape.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s> \\ <|end|><|end|>"), (1, 2, "user", None), (1, 3, "assistant", "é😀\n"),
             (2, 0, None, ""), (3, 0, "assistant", "a" * 5000)]
    chats = chat_format.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), vocabulary)
    coder = chat_format.encoding(vocabulary)
    rows = sorted(chats.collect(), key=lambda r: (r.conv_id, r.place))
    assert len(rows) == len(turns)
    for conv in {r.conv_id for r in rows}:
        ids, mask = (np.concatenate([r[c] for r in rows if r.conv_id == conv]) for c in ("input_ids", "loss_mask"))
        assert all(ids[r.start : r.start + len(r.input_ids)].tolist() == r.input_ids for r in rows if r.conv_id == conv)
        own = [t for t in turns if t[0] == conv]
        assert chat_format.read_turns(ids, coder) == [(r or "", t or "") for _, _, r, t in own]
        assert chat_format.unescaped(coder.decode(ids[mask == 1].tolist())) == "".join(t for *_, r, t in own if r == "assistant")
    back = {r.conv_id: r for r in chat_format.read_back(chats, vocabulary).collect()}
    assert back[3].loss_sha256 == hashlib.sha256(b"a" * 5000).hexdigest()
    assert all(c not in chat_format.escaped(c * 2 + "\\" + c) for c in chat_format.CONTROL)


def test_long_conversation_is_one_row_per_turn(spark):
    # Made-up turns; one conversation spans several batches, and so do the rows without a conv_id.
    turns = [(c, i, ("user", "assistant")[i % 2], f"turn {i} \\") for c in (1, None) for i in range(2500)]
    vocabulary = chat_format.default_vocabulary()
    chats = chat_format.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), vocabulary)
    assert chats.count() == len(turns) and chats.agg(F.max(F.size("input_ids"))).first()[0] < 20
    said = "".join(f"{r}\n{t}\n" for c, _, r, t in turns if c == 1)
    loss = "".join(t for c, _, r, t in turns if c == 1 and r == "assistant")
    got = {r.conv_id: r for r in chat_format.read_back(chats, vocabulary).collect()}
    assert set(got) == {1, None} and all(r.n_turns == 2500 and r.loss_chars == len(loss) for r in got.values())
    assert {r.turns_sha256 for r in got.values()} == {hashlib.sha256(said.encode()).hexdigest()}
    assert {r.loss_sha256 for r in got.values()} == {hashlib.sha256(loss.encode()).hexdigest()}


def test_arc_records_become_warc(spark, folder):
    def arc(version, lines):
        block = f"{version} 0 made-up\nfields\n"
        return (f"filedesc://x 0.0.0.0 20200101000000 text/plain {len(block)}\n{block}\n" + "".join(lines)).encode()

    one = arc("1", [f"http://a/{i} 192.0.2.1 2020010203040{i} text/html {len(p)}\n{p}\n" for i, p in enumerate(["<p>same</p>", "", "<p>same</p>"])])
    two = arc("2", ["http://b/ 192.0.2.2 20210101000000 text/html 200 - - 0 x.arc 4\nbody\n", "http://cut/ 192.0.2.2 20210101000000 text/html 200 - - 0 x.arc 99\nbo"])
    archives = spark.createDataFrame([("one.arc", one), ("two.arc", two), ("none.arc", None), ("empty.arc", b"")], "path string, content binary")
    records = web_archives.with_revisits(web_archives.converted(archives), "url")
    web_archives.write_warc(records, f"{folder}/warc")
    got = web_archives.read_warc(spark, f"{folder}/warc", "X").collect()
    assert sorted((r.record_type, r.payload_bytes) for r in got if r.record_type == "response") == [("response", 0), ("response", 4), ("response", 11)]
    revisit, = (r for r in got if r.record_type == "revisit")
    assert revisit.refers_to in {r.record_id for r in got if r.payload_bytes == 11 and r.record_type == "response"}
    assert {r.date for r in records.collect()} >= {"2020-01-02T03:04:00Z", "2021-01-01T00:00:00Z"}


def test_license_lines(spark):
    text = "Some prose.\nLICENSED under the Apache License - Version 2.0!\nreleased under the sun\n"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "\n \n"), (4, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string")
    got = [(r.doc_id, r.license, r.line) for r in licenses.license_notices(docs).collect()]
    assert sorted(got) == [(1, "Apache-2.0", 1), (4, "CC-BY-NC-4.0", 0)]


def test_license_notices_inside_paragraphs_and_across_lines(spark):
    full = dict(licenses.full_texts())
    texts = {
        1: ("All rights reserved by the authors. Released under the MIT License.", ["MIT"]),
        2: (f"{prose(1, 9)}\nThis work is licensed under the GNU General Public\nLicense, version 3. {prose(2, 9)}", ["GPL-3.0"]),
        3: ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with it.', ["Apache-2.0"]),
        4: (f"{prose(3, 50)}\n{full['ISC']}\n{prose(4, 50)}\n{full['GPL-2.0']}", ["ISC", "GPL-2.0"]),
        5: ("Licensed under CC BY 4.0\n" * 2000, ["CC-BY-4.0"] * 2000),
        6: (full["AGPL-3.0"], ["AGPL-3.0"]),
        7: ("Licensed under CC", []), 8: ("BY 4.0", []),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string").coalesce(1)
    got = {i: [] for i in texts}
    for r in sorted(licenses.license_notices(docs).collect(), key=lambda r: r.line):
        got[r.doc_id].append(r.license)
    assert got == {i: names for i, (_, names) in texts.items()}


def test_mixing_reaches_the_rates(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 > 1, "large").alias("source"), F.lit(9).alias("copy")
    )
    rates = spark.createDataFrame([("small", 3.0), ("large", 0.5), (None, 250.0), ("absent", 2.0)], "source string, rate double")
    counts = {r.source: r["count"] for r in mixing.mixed(docs, rates).groupBy("source").count().collect()}
    assert abs(counts["small"] / 2000 - 3) < 0.2 and abs(counts["large"] / 16_000 - 0.5) < 0.03 and abs(counts[None] / 2000 - 250) < 2
    again = mixing.mixed(docs, rates).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in again} == counts


def test_ranking_holds_on_unseen_texts():
    good, poor = [prose(i, 60 + i % 50) + "." for i in range(200)], [" | ".join(["spam"] * (20 + i % 30)) + "!!!" for i in range(200)]
    features = text_features(pa.array([*good, *poor, None, ""]))
    label = np.r_[np.ones(200, int), np.zeros(200, int)]
    train = np.arange(400) % 5 != 0
    scores = quality.rank(features[:400][train], label[train]).scores(features)
    assert ((scores[:400] >= quality.ACCEPTED) == (label == 1))[~train].all()
    assert scores[400] == scores[401]
    assert (quality.rank(features[:5], label[:5]).scores(features) >= quality.ACCEPTED).all()


def test_quality_is_learned_from_all_labelled_documents(spark, tmp_path):
    # Made-up texts. The poor ones come last in the order of their ids' hashes.
    ids = [r.id for r in spark.range(14_000).orderBy(F.xxhash64("id")).collect()]
    poor = set(ids[-1000:])
    rows = [(i, " | ".join(["spam"] * (20 + i % 30)) + "!!!" if i in poor else prose(i, 20 + i % 20) + ".", int(i not in poor)) for i in ids]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    table.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    got = quality.scored_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got if not r.predicted} == poor and len(got) == len(ids)


def test_the_quantile_of_all_ranks_is_exact(spark):
    ranks = np.random.default_rng(1).normal(size=30_000)
    table = spark.createDataFrame([(float(x),) for x in ranks], "rank double")
    for below in (1, 7_000, 29_999):
        assert quality._cut(table, below, len(ranks)) == pytest.approx(np.sort(ranks)[below - 1 : below + 1].mean())


def test_toxicity_finds_unseen_spellings():
    # Made-up insults: one invented stem with endings; those ending in "ux" are not trained on.
    def texts(endings, n, start):
        clean = [prose(start + i, 40) for i in range(n)]
        return clean, [f"{prose(start + n + i, 20)} grobzal{endings[i % len(endings)]} {prose(start + 2 * n + i, 20)}" for i in range(n)]

    clean, bad = texts(["an", "et", "ort", "im"], 150, 1000)
    model = toxicity.train(pa.array(clean + bad), np.r_[np.zeros(150, int), np.ones(150, int)])
    clean, bad = texts(["ux"], 50, 9000)
    assert (model.scores(pa.array(clean)) < 0.5).mean() > 0.9 and (model.scores(pa.array(bad)) >= 0.5).mean() > 0.9
    empty = model.scores(pa.array([None, "", " "]))
    assert (empty < 0.5).all() and empty[0] == empty[1]
