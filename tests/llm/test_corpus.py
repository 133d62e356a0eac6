"""The corpus operators against plain Python, on rows made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tempfile
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickweave.llm import (bpe, exact_dedup, fingerprints, language, licenses, line_dedup, packing,
                           sharding, simhash, token_files)
from tickweave.llm.components import components
from tickweave.llm.license_texts import LICENSE_TEXTS

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_ENDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, count long, group string, part int"


def body(text):
    return text or ""


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["stone", "River", "cloud", "ÉTÉ", "night.", "Wood", "12", "x", "日本", "“so”"]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(rng.randint(1, 6)))
             for _ in range(60)]
    texts += [texts[0], texts[0].upper(), None, "", " \n ", "?!", "w" * 3000, "long line " * 4000]
    found = [(i, t, 1, "g", None) for i, t in enumerate(texts)]
    return found + [found[3], (None, texts[5], 1, None, 2), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, rows, keep, best):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), body(text))].append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        kept = best((i for i in ids if i is not None), default=None)
        want.update((i, kept, len(ids), hashlib.sha256(text.encode()).hexdigest(), i == kept) for i in ids)
    assert Counter(map(tuple, exact_dedup.mark_copies(docs, keep=keep).collect())) == want


def test_a_very_frequent_text_is_one_group(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 3 = 0, 'Same', string(id)) text")
    found = exact_dedup.mark_copies(docs).where("doc_id % 3 = 0").selectExpr("keep_id", "group_size").distinct()
    assert [tuple(r) for r in found.collect()] == [(0, 1334)]


def test_shards_are_even_and_gapless(spark, docs, rows):
    found = sharding.assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = spark.range(5000).selectExpr("id doc_id", "repeat('x', int(id % 50)) || id text")
    sizes = [r[1] for r in sharding.assign_shards(many, 4).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)


def test_minimax_capacity_is_the_least():
    rng = random.Random(2)
    for _ in range(200):
        sizes, shards = [rng.randint(0, 9) for _ in range(rng.randint(1, 8))], rng.randint(1, 4)
        if not any(sizes):
            continue

        def best(at, left, sizes=sizes):
            if left == 1:
                return sum(sizes[at:])
            return min(max(sum(sizes[at:cut]), best(cut, left - 1)) for cut in range(at, len(sizes) + 1))
        cuts = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(0, shards)


def test_fingerprints_locate_an_edit(spark):
    sentences = [f"This is sentence number {i}." for i in range(200)]
    edited = [*sentences[:150], "Something else.", *sentences[150:]]
    marks = spark.createDataFrame([("\n".join(sentences), "\n".join(edited))], "a string, b string") \
        .select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    row = marks.select("a", "b", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
                       fingerprints.changed_sections(F.col("b"), F.col("a")).alias("changed")).head()
    assert row["a"] != row["b"] and row["near"] > 0.98 and 1 <= len(row["changed"]) <= 2


def test_next_document(docs, rows):
    found = fingerprints.with_next(docs, {}).where("doc_id is not null").collect()
    ids = [r[0] for r in sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)]
    follows = {a: b for a, b in zip(ids, ids[1:]) if a != b}
    assert len(found) == sum(r[0] is not None for r in rows)
    assert all(r["next_doc_id"] in (follows[r["doc_id"]], r["doc_id"]) for r in found if r["doc_id"])


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_ENDS])
def test_ids_are_those_of_the_library(path):
    rng = random.Random(1)
    parts = ["a", "b", "'s", "'re", " ", "  ", "\n", "　", "\xa0", "é", "́", "1", "!", "日本", "İ", "Σ",
             "<|endoftext|>", "|", ".", ",", "the", " Und", "\x85", "\x1c", "🎉"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdeféß!'s1", k=4000)), "a" * 3000, "🎉" * 1500, ""]
    ids, ends = bpe.encode_texts(pa.array(texts), path)
    tokenizer = bpe.load(path)
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == want
    if path == BYTE_LEVEL:
        assert bpe.decode_texts(ids, ends, path).to_pylist() == [
            tokenizer.decode(i, skip_special_tokens=False) for i in want]
    file = token_files.TokenFile(token_files.to_bytes(pa.array([None, *range(1, len(ends))]), ends, ids))
    assert (file.ids() == ids).all() and file.doc_ids.null_count == 1
    assert all(file.token(i) == ids[i] for i in range(0, len(ids), 53))


def test_every_id_is_packed_once(docs, rows):
    pieces = packing.pack(docs, BYTE_LEVEL, 64).where("doc_id is not null and doc_id != 3").collect()
    tokenizer, texts = bpe.load(BYTE_LEVEL), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(texts[p["doc_id"]]) and p["offset"] + p["length"] <= 64
        texts[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert texts == {r[0]: [*tokenizer.encode(body(r[1]), add_special_tokens=False).ids, 1]
                     for r in rows if r[0] not in (None, 3)}


def test_simhash_links_like_all_pairs(spark):
    rng = random.Random(3)
    prints = []
    for _ in range(40):
        prints.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 5)):
            prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[root[a]] for a in prints):
            break
    links = simhash.similar_prints(spark.createDataFrame([(p,) for p in prints], "print long"), 3)
    found = dict(map(tuple, components(links, "one", "other").collect()))
    assert {p: found.get(p, p) for p in prints} == root


def test_rounds_leave_no_shuffle_files_behind(spark):
    def files():
        return set(glob.glob(f"{spark.conf.get('spark.local.dir', tempfile.gettempdir())}/blockmgr-*/*/shuffle_*"))

    links = spark.range(0, 2000, 1, 4).selectExpr("id AS one", "id + 1 AS other")
    before = files()
    links.groupBy("other").count().collect()
    of_one_step = len(files() - before)
    before = files()
    assert components(links, "one", "other").where("root = 0").count() == 2000
    assert 0 < len(files() - before) < 2 * of_one_step


def test_near_copies_of_odd_rows(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == len(rows) and groups[60] == groups[0] == 0
    assert len({groups[r[0]] for r in rows if r[0] is not None and not body(r[1]).strip()}) == 1


def test_repeated_lines_like_all_pairs(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choices([f"w{i}" for i in range(40)], k=rng.randint(1, 12))) for _ in range(150)]
    for _ in range(150):
        words = rng.choice(lines).split()
        words[rng.randrange(len(words))] = "Other"
        lines.append(" ".join(words))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 5]) for i in range(0, 300, 5)]
    want, sets = set(), []
    for i, text in enumerate(texts):
        for n, line in enumerate(text.lower().split("\n")):
            own = set(line.split())
            if any(len(own & other) >= 0.8 * len(own | other) - 1e-9 for other in sets):
                want.add((i, n))
            sets.append(own)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert set(map(tuple, line_dedup.repeated_lines(docs).collect())) == want
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    kept = {i: "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in want) for i, t in enumerate(texts)}
    assert left == {i: t for i, t in kept.items() if t}


def test_lines_with_many_close_but_different_neighbours(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(40)]
    lines = []
    for number in range(240):
        words = list(base)
        for place in rng.sample(range(40), rng.choice([4, 5, 5, 6])):
            words[place] = f"w{rng.randint(40, 70)}"
        lines.append(" ".join(words))
    sets = [set(line.split()) for line in lines]
    want = {(n, 0) for n, own in enumerate(sets)
            if any(len(own & other) >= 0.8 * len(own | other) - 1e-9 for other in sets[:n])}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert 0 < len(want) < len(lines)
    assert set(map(tuple, line_dedup.repeated_lines(docs).collect())) == want


def test_long_lines_meet_few_others(spark):
    rng = random.Random(9)
    lines = [rng.sample([f"w{i}" for i in range(2000)], rng.randint(90, 260)) for _ in range(300)]
    lines += [line[:-len(line) // 20] for line in lines[:40]]
    docs = spark.createDataFrame([(n, " ".join(line)) for n, line in enumerate(lines)], "doc_id long, text string")
    bodies = line_dedup._bodies(docs, "doc_id", "text")
    distinct = line_dedup._distinct_lines(bodies, line_dedup.word_rarity(bodies), 0.8)
    assert line_dedup._candidates(distinct.withColumn("wanted", F.lit(1)), 0.8).count() < 60
    assert set(map(tuple, line_dedup.repeated_lines(docs).collect())) == {(n, 0) for n in range(300, 340)}


def test_language_of_unseen_texts(spark):
    rng = random.Random(6)
    sounds = {"one": ["ka", "to", "mi", "ru"], "two": ["sch", "ung", "ein", "ber"]}
    data = [(i, "".join(rng.choices([*sounds[lang], " "], k=80)), lang)
            for i in range(300) for lang in [rng.choice(["one", "two"])]]
    docs = spark.createDataFrame([*data, (900, "12 ?", "one"), (901, None, "two")],
                                 "doc_id long, text string, lang string")
    network = language.train(docs.where("doc_id < 200"))
    found = {r["doc_id"]: r for r in language.identify(docs, network).collect()}
    right = [found[i]["lang_pred"] == lang for i, _, lang in data if i >= 200]
    assert np.mean(right) > 0.95 and {found[i]["lang_pred"] for i in (900, 901)} == {"und"}


def test_license_notices(spark):
    wording = licenses.TEMPLATES[2][1]
    middle = wording.index("rights to use")
    docs = spark.createDataFrame([
        (1, "Some words.\nreleased under the MIT license\nMore."), (2, wording[:middle] + "\n" + wording[middle:]),
        (3, "The license of the bus driver."), (4, None), (5, "")], "doc_id long, text string")
    found = {(r["doc_id"], r["line"], r["lines"], r["license"]) for r in licenses.scan(docs).collect()}
    assert found == {(1, 1, 1, "MIT"), (2, 0, 2, "MIT")}


def test_license_notices_in_comments_and_prose(spark):
    wording = textwrap.fill(licenses.TEMPLATES[2][1], 70)
    comment = "\n".join(f"# {line}".strip() for line in f"A small tool.\n\n{wording}\n\nNo warranty.".split("\n"))
    docs = spark.createDataFrame([
        (1, comment), (2, comment.replace("\n#\n", "\n")),
        (3, "The tool was written by two friends and is released under the MIT License. It has no tests.")],
        "doc_id long, text string")
    found = {(r["doc_id"], r["line"], r["lines"], r["license"]) for r in licenses.scan(docs).collect()}
    lines = wording.count("\n") + 1
    assert found == {(1, 2, lines, "MIT"), (2, 1, lines, "MIT"), (3, 0, 1, "MIT")}


def test_licenses_and_their_versions(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version.")
    cases = [
        (gnu.format("program", "General", 3), ["GPL-3.0"]), (gnu.format("program", "General", 2), ["GPL-2.0"]),
        (gnu.format("library", "Lesser General", 2.1), ["LGPL-2.1"]), (gnu.format("program", "General", 9), []),
        (gnu.format("program", "Affero General", 3), ["AGPL-3.0"]), ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("Licensed under CC BY 3.0.", ["CC-BY-3.0"]),
        ("Distributed under the Mozilla Public License 2.0.", ["MPL-2.0"]),
        ("Licensed under the GNU General Public License.", ["GPL"]), ("Licensed under GPLv2", ["GPL-2.0"]),
        ("Licensed under the Apache License, Version 1.1.", [])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.scan(docs).collect())
    assert found == [(i, name) for i, (_, names) in enumerate(cases) for name in names]


def test_whole_licenses(spark):
    texts = {name: wording for name, wording in reversed(LICENSE_TEXTS)}
    numbered = texts["BSD-3-Clause"].replace("Redistributions of", "\n\n1. Redistributions of").replace(
        "Redistributions in", "\n\n2. Redistributions in").replace("Neither", "\n\n3. Neither").replace("THIS", "\n\nTHIS")
    docs = spark.createDataFrame([
        (1, f"Copyright 2020 A. Writer\n\n{numbered}\n\nint main;"), (2, textwrap.fill(texts["BSD-2-Clause"], 70)),
        (3, textwrap.fill(texts["Zlib"], 60)), (4, f"Notes.\n\n{texts['CC0-1.0']}"), (5, textwrap.fill(texts["MIT"], 80)),
        (6, "Neither the name nor the copyright of the river was known.")], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.scan(docs).collect()}
    assert found == {(1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (3, "Zlib"), (4, "CC0-1.0"), (5, "MIT")}


def test_empty_tables(empty, spark, tmp_path):
    for found in (exact_dedup.mark_copies(empty), sharding.assign_shards(empty, 4), fingerprints.with_next(empty, {}),
                  packing.pack(empty, BYTE_LEVEL), bpe.encode_and_decode(empty, BYTE_LEVEL),
                  simhash.near_duplicates(empty), line_dedup.drop_repeated_lines(empty), licenses.scan(empty),
                  language.identify(empty, None)):
        assert found.count() == 0
    assert token_files.write(empty, BYTE_LEVEL, str(tmp_path), 2) == []


def test_odd_rows_do_not_crash(docs, rows, spark, tmp_path):
    assert bpe.encode_and_decode(docs, BYTE_LEVEL).count() == len(rows)
    assert language.identify(docs, None).count() == len(rows)
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    files = token_files.write(docs, WORD_ENDS, str(tmp_path), 2)
    found = token_files.read(spark, str(tmp_path), files).collect()
    assert len(found) == len(rows) and min(r["start"] for r in found) == 0


def test_pipeline_keeps_unlabelled_texts(spark):
    docs = spark.createDataFrame([(1, "Some words.", None), (2, "12 34", None), (3, None, None), (4, "Été", None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_pipeline_tells_rows_with_the_same_identifier_apart(spark, tmp_path):
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40))
    common, own, copied = line(), [line() for _ in range(8)], line()
    rows = [(1, f"{common}\n{own[0]}", "en", 0)]
    for i, doc_id in enumerate((None, None, None, 7, 7), 1):
        rows.append((doc_id, f"{common}\n{own[i]}" if i % 2 else f"{own[i]}\n{common}", "en", 0))
    rows += [(None, copied, "en", 0), (None, copied.replace(" ", "\n", 20), "en", 0), (None, "12 34", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())
    copies = [text for _, text in found if text.split() == copied.split()]
    assert len(copies) == 1
    assert [f for f in found if f[1] not in copies] == sorted(
        [(1, f"{common}\n{own[0]}"), *((doc_id or 0, own[i]) for i, doc_id in enumerate((None, None, None, 7, 7), 1))])


def test_pipeline_keeps_columns_with_clashing_names(spark, tmp_path):
    rows = [(1, "Some words here\nand more of them", "en", 10, 5, "x"), (2, "Some words here\nother lines below", "en", 11, 6, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row_id long, _gone int, `row_id_` string")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert {tuple(r[c] for c in columns if c != "text") for r in docs.collect()} == {(1, "en", 10, 5, "x"), (2, "en", 11, 6, "y")}
    assert {r.text for r in docs.collect()} == {rows[0][1], "other lines below"}


def test_words_are_sorted_by_one_number():
    rng = np.random.default_rng(8)
    for lines, ranks, words in ((50, 1 << 18, 1 << 63), (1, 1, 1 << 63), (40, 1 << 18, 9), (1 << 45, 1 << 18, 1 << 63), (0, 1, 5)):
        count = 400 if lines else 0
        line = np.sort(rng.integers(0, max(1, lines), count))
        word = rng.integers(0, words, count, dtype=np.uint64)
        rank = rng.integers(0, min(ranks, 30), count).astype(np.int32)
        order = line_dedup._sorted_words(line, rank, word, ranks)
        rows = list(zip(line.tolist(), rank.tolist(), word.tolist(), strict=True))
        assert [rows[i] for i in order] == sorted(rows)
