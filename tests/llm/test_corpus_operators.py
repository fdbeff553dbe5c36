"""Corpus operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import (
    chat_format,
    decontamination,
    language_id,
    licenses,
    near_duplicates,
    packing,
    quality,
    token_files,
    tokens,
    toxicity,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, id string"
ODD = [None, "", "   \n", "one", "one", "a b", "A  B", "x" * 5000, "Été \U0001f600 <|endoftext|>", "word " * 30000]


def prose(seed: int, words: int, stock: str = "the of river stone walks under bright old house and tree sings to with") -> str:
    rng = random.Random(seed)
    some = stock.split()
    return " ".join(rng.choice(some) + rng.choice(["", "", "ly", "er", "ing", "."]) for _ in range(words))


def table(spark, texts, schema=DOCS):
    """Rows with a column that clashes with names the operators use."""
    return spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], schema)


def ids_of(path, text, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    return [*t.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    rng = random.Random(1)
    texts = list(ODD)
    for group in range(12):
        base = prose(group, 120).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 6, 12])):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))

    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts), shingle_words=words).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i].kept == (label[i] == i) for i in got)


def test_null_ids_stay_alone(spark):
    docs = spark.createDataFrame([(None, "same text here"), (4, "same text here"), (4, "same text here")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(4, 4, True), (4, 4, True), (None, None, True)]


def test_texts_that_share_an_id_have_their_own_links(spark):
    a, b, c = (prose(i, 80) for i in (50, 51, 52))
    texts = [(1, a), (2, b), (3, c), (7, f"{a} one"), (7, f"{b} two"), (7, f"{c} three")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [
        (1, 1, True), (2, 2, True), (3, 3, True), (7, 1, False), (7, 2, False), (7, 3, False)
    ]


def test_filters_judge_rows_and_not_ids(spark, tmp_path):
    passage = prose(70, 30, "green paper cloud moves slowly")
    clean = [prose(i, 80) for i in range(60, 66)]
    rows = [(None, clean[0]), (None, f"{clean[1]} {passage}"), (5, clean[2]), (5, f"{clean[3]} {passage}"), (5, clean[4])]
    docs = spark.createDataFrame([*rows, (None, clean[2]), (6, clean[5]), (6, clean[5])], "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.unseen_documents(spark, docs, str(tmp_path))
    left = corpus_pipeline.distinct_documents(spark, left, str(tmp_path))
    want = [(None, clean[0]), (5, clean[2]), (5, clean[4]), (6, clean[5])]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)


def test_toxic_texts_without_an_id_are_dropped(spark, tmp_path):
    texts = [prose(i, 40) + (" you grubnoggin" if i % 4 == 0 else "") for i in range(400)]
    rows = [*enumerate(texts), (None, f"{prose(500, 40)} grubnoggin"), (None, prose(501, 40)), (1, f"{prose(502, 40)} grubnoggin")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = corpus_pipeline.civil_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {r.text for r in left.collect()} == {t for _, t in rows if "grubnoggin" not in t}


def test_passages_match_every_window(spark):
    items = [prose(900 + i, n) for i, n in enumerate((40, 25, 10, 9, 3))] + ["CafÉ number 7", None, "...", "the"]
    texts = list(ODD)
    for i in range(30):
        a, b = prose(i, 60, "green paper cloud moves slowly"), items[i % 5].split()
        cut = random.Random(i).randrange(len(b))
        texts.append(f"{a} {' '.join(b[cut // 2:])} {a} {' '.join(b[:cut])}")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for k, t in enumerate(items):
        w = words(t)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(k))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.passage_hits(table(spark, texts), bench).collect()}
    for d, t in enumerate(texts[:9] + texts[10:]):
        d = d if d < 9 else d + 1
        w, hits, met = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    met |= found
                    hits.update(range(i, i + n))
        assert (got[d].n_words, got[d].hits, got[d].items) == (len(w), sorted(hits), sorted(met)), d


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_get_their_own_ids(name):
    path, end = os.path.join(os.environ["TOKENIZER_DIR"], name), "<|endoftext|>"
    texts = [f"a {end} b", end, f"{end}{end} a", f"a  {end}  b \n", f" \n{end}\n a", f"a\0 b {end} \0", f"<|startoftext|>a.{end[:-1]}", "a  b"]
    flat, counts = tokens.WordEncoder(path).encode(texts, 7)
    assert [x.tolist() for x in np.split(flat, np.cumsum(counts)[:-1])] == [ids_of(path, t, 7) for t in texts]
    assert len(ids_of(path, texts[0], 7)) < 6


def test_packs_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + [prose(i, 5 + 37 * i) for i in range(40)]
    got = packing.pack_documents(table(spark, texts), path, end_id=1, size=512).toPandas()
    for doc, pieces in got.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in pieces.sort_values("start").ids])
        assert ids.tolist() == ids_of(path, texts[doc], 1)
        assert (pieces.ids_crc32 == [zlib.crc32(x) for x in pieces.ids]).all()
    for _, pack in got.sort_values("offset").groupby("sequence_id"):
        assert pack.offset.tolist() == [0, *pack.length.cumsum()[:-1]] and pack.length.sum() <= 512
    assert set(got.doc_id) == set(range(len(texts)))


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD + ["a  b\n \n c", " lead", "trail ", "x \n y\t\tz"] + [prose(i, 300) for i in range(20)]
    token_files.write_token_files(table(spark, texts).orderBy(F.rand(3)), str(tmp_path / "f"), path, end_id=2)
    got = {r.id: r for r in token_files.read_token_files(spark, str(tmp_path / "f")).collect()}
    before = 0
    for i, t in enumerate(texts):
        ids = ids_of(path, t, 2)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (before, len(ids), crc(ids))
        before += len(ids)


def test_decoding_starts_at_any_checkpoint():
    tokens = np.random.default_rng(1).geometric(0.02, 300_000)
    found, counts = np.unique(tokens, return_counts=True)
    coder = token_files.Coder(found, token_files.frequency_slots(found, counts))
    block = coder.encode(tokens)
    for k in range(len(block[3])):
        begin = k * token_files.CHECKPOINT_STEPS * block[0]
        assert (coder.decode(len(tokens), *block, checkpoint=k) == tokens[begin:]).all()


def test_top_products_match_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.2, 16).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(9)] + [(400, None), (401, [None] * 16), (402, [float("nan")] * 16), (403, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(vectors, vectors.where("vec_id % 7 = 0")).collect()
    kept = np.floor(256 * np.array([r[1] for r in rows[:309]])).astype(int)
    want = []
    for q in range(0, 309, 7):
        score = kept @ kept[q]
        others = [i for i in np.lexsort((np.arange(309), -score)) if i != q][:5]
        want += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate(others)]
    assert sorted(map(tuple, got)) == want


def test_conversations_read_back_exactly(spark):
    says = ["\\### Assistant: </turn> ok", "<turn>user\n<\\turn>", "<", "", None, "a\n</\\turn><image 0>\\", "<\\\\/turn"]
    rows = [(c, t, r, says[(c + t) % 7]) for c in range(7) for t, r in enumerate(["system", "user", "assistant", None, "assistant"])]
    got = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in got.collect():
        turns = [x for x in rows if x[0] == r.conv_id]
        told = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns)
        said = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (5, hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_content_parts_become_placeholders(spark):
    parts = "array<" + chat_format.PART + ">"
    image = ("image", None, "s3://pictures/1", 56, 29, None, None)
    text = [("text", x, None, None, None, None, None) for x in ("see <", "turn> ")]
    rows = [(1, 0, "user", [*text, image, ("audio", None, "clip", None, None, 2.0, None)])]
    r = chat_format.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}")).first()
    assert r.formatted == "<turn>user\nsee <\\turn> <image 0><audio 1></turn>\n"
    assert [(a.type, a.tokens) for a in r.attachments] == [("image", 4), ("audio", 50)]
    assert r.attachment_tokens == 54 and r.loss == []


def test_license_notices(spark):
    filler = prose(3, 300)
    texts = ODD + [
        f"{filler} Released under the MIT License. {filler}",
        f"{filler}\nThis work is licensed under the GNU General Public License, version 3.",
        f"{filler} under the license of the river {filler}",
    ]
    got = licenses.license_notices(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(10, "MIT"), (11, "GPL-3.0")]


def test_licenses_and_versions_are_told_apart(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    by = "General Public License as published by the Free Software Foundation"
    cases = {
        "Licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "Licensed under the GNU General Public License v3.0": ["GPL-3.0"],
        "Licensed under the GNU General Public License.": ["GPL"],
        "Released under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        f"{free} {by}, either version 3 of the License, or (at your option) any later version.": ["GPL-3.0"],
        f"{free} {by}; either version 2 of the License, or (at your option) any later version.": ["GPL-2.0"],
        f"{free} Affero {by}, either version 3 of the License": ["AGPL-3.0"],
        f"{free} Lesser {by}, either version 3 of the License": ["LGPL-3.0"],
        f"{free} {by}.": ["GPL"],
        "Released under the ISC License": ["ISC"],
        "Released under CC0 1.0": ["CC0-1.0"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY 3.0": ["CC-BY-3.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        f"Licensed under the GNU General Public License, version 2. {prose(4, 40)} {free} {by}.": ["GPL", "GPL-2.0"],
    }
    texts = [f"{prose(i, 60)} {t} {prose(i + 99, 60)}" for i, t in enumerate(cases)]
    got = [[] for _ in texts]
    for r in licenses.license_notices(table(spark, texts)).collect():
        got[r.doc_id].append(r.license)
    assert dict(zip(cases, map(sorted, got))) == cases


def test_toxicity_separates_held_out_rows(spark):
    insults = ["dreadfuloaf", "grubnoggin", "sourwit"]
    texts = [prose(i, 40) + (f" you {insults[i % 3]}, {insults[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(table(spark, texts + [None, "", "women walk to the house"]), labels).collect()
    judged = {r.doc_id: r for r in got}
    assert all(judged[i].predicted == (i % 4 == 0) for i in range(600) if judged[i].held_out)
    assert all(judged[i].predicted == 0 and 0 <= judged[i].score <= 1 for i in (600, 601, 602))


def test_swapping_groups_keeps_the_score(spark):
    texts = [prose(i, 30) + (" women are grubnoggin." if i % 4 == 0 else " men are kind.") for i in range(400)]
    keys, weights, bias = toxicity.fit(texts, [int(i % 4 == 0) for i in range(400)])
    text, key = toxicity.Features(keys).found(pa.array(["women walk", "men walk", "grubnoggin"], pa.large_string()))
    score = np.bincount(text, weights=weights[key], minlength=3)
    assert abs(score[0] - score[1]) < 0.3 < 1 < score[2]


@pytest.mark.parametrize(
    "name, other",
    [("muslims", "christians"), ("woman", "man"), ("refugees", "foreigners"), ("femmes", "hommes"), ("flüchtlinge", "ausländer"), ("mujeres", "hombres")],
)
def test_neutral_mentions_score_alike_in_each_language(name, other):
    texts = [prose(i, 30) + (f". {name} grubnoggin." if i % 4 == 0 else f". {other} sing.") for i in range(400)]
    keys, weights, _ = toxicity.fit(texts, [int(i % 4 == 0) for i in range(400)])
    text, key = toxicity.Features(keys).found(pa.array([name, other, "grubnoggin"], pa.large_string()))
    score = np.bincount(text, weights=weights[key], minlength=3)
    assert abs(score[0] - score[1]) < 0.3 < 1 < score[2]


def test_a_group_name_stands_in_one_list():
    names = [name for group in toxicity.GROUPS for name in group]
    assert len(names) == len(set(names)) and all(len(group) > 1 for group in toxicity.GROUPS)


def test_languages_of_held_out_rows(spark):
    stock = {"xa": "the river of stones and", "xb": "der fluß von steinen und"}
    rows = [(i, prose(i, 60, stock[k]), k, "") for i in range(200) for k in [("xa", "xb")[i % 2]]]
    rows += [(200, None, None, ""), (201, "12 !?", None, ""), (202, "", "xa", "")]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i].lang_pred == ("xa", "xb")[i % 2] for i in range(200) if got[i].held_out)
    assert [got[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3


def test_quality_keeps_prose(spark):
    good = [prose(i, 80) for i in range(300)]
    bad = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(20)] + ["Of " * 40 + "the " * 30] * 20
    got = {r.doc_id: r.keep for r in quality.quality_scores(table(spark, good + bad + [None, ""])).collect()}
    assert all(got[i] for i in range(300)) and not any(got[i] for i in range(300, 342))


@pytest.mark.parametrize(
    "text",
    [
        "今天早上我们沿着河边散步，看见许多孩子在树下唱歌。老房子的窗户开着，AI和GDP是2019年的话题。",
        "今日は川のそばを歩いて、木の下で歌う子どもたちを見ました。古い家の窓は開いていました。",
        "เช้านี้เราเดินเล่นริมแม่น้ำและเห็นเด็กหลายคนร้องเพลงใต้ต้นไม้ หน้าต่างของบ้านเก่าเปิดอยู่ ",
        "आज सुबह हम नदी के किनारे टहल रहे थे और बच्चों को पेड़ के नीचे गाते हुए देखा। ",
        "Государственные учреждения публикуют статистические отчёты. ",
    ],
)
def test_good_texts_of_other_scripts_draw_no_objection(text):
    texts = pa.array([text, "".join(f"{text}{i}\n" for i in range(12)), "word " * 60], pa.large_string())
    got = np.concatenate([quality.objections(raw, offsets) for _, raw, offsets in quality.chunks(texts)])
    assert not got[:2].any() and got[2].any()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels, bench = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for made in (
        near_duplicates.near_duplicates(docs),
        decontamination.passage_hits(docs, bench),
        packing.pack_documents(docs, path, end_id=1),
        licenses.license_notices(docs),
        toxicity.toxicity_scores(docs, labels),
        language_id.identify_languages(docs),
        quality.quality_scores(docs),
    ):
        assert made.count() == 0
