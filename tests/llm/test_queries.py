"""The corpus queries over a small stored table, against plain Python."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
import xxhash

from tickweave.llm import fingerprints, queries

SPACE = r"[^\x20\x09-\x0D]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["Stone", "river", "cloud.", "ÉTÉ", "night", "wood.", "12", "日本", "so"]
    found = ["".join(" ".join(rng.choices(words, k=rng.randint(1, 30))) + rng.choice(["\n", "\n\n", ". "])
                     for _ in range(rng.randint(1, 40))) for _ in range(50)]
    found += [None, "", "\n", found[0], found[0].upper(), found[1].lower(), found[2] + " so", "x" * 5000, "Wood. " * 3000]
    return dict(zip(rng.sample(range(1000), len(found)), found, strict=True))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en", "web") for i, t in texts.items()], "doc_id long, text string, lang string, "
                          "source string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def tree(text):
    """The root, and each section as a list of paragraphs, which are tuples of leaf codes."""
    nodes, found = [[]], [[]]
    for paragraph in re.findall(fingerprints.PARAGRAPH, text):
        if nodes[-1] and nodes[-1][-1].endswith("0"):
            nodes.append([])
            found.append([])
        leaves = [sha(leaf) for leaf in re.findall(fingerprints.LEAF, paragraph)]
        codes = tuple(leaf[:8] for leaf in leaves)
        nodes[-1].append("".join(codes) + "=" + sha("".join(leaves)))
        found[-1].append(codes)
    return sha(" ".join(sha("-".join(section)) for section in nodes)), found


def likeness(one, other):
    if one[0] == other[0]:
        return 1.0
    every = sum(len({leaf for section in side[1] for part in section for leaf in part}) for side in (one, other))
    one, other = ({tuple(section) for section in side[1]} for side in (one, other))
    for _ in range(2):  # the children of branches that only one side has
        one, other = ({child for branch in a - b for child in branch} for a, b in ((one, other), (other, one)))
    return 1 - len(one ^ other) / every


def test_edit_fingerprints(spark, texts, folder):
    found = {r["doc_id"]: r for r in queries.edit_fingerprints(spark, folder).collect()}
    order = sorted(texts, reverse=True)
    assert len(found) == len(texts)
    for doc, after in zip(order, order[1:] + order[:1], strict=True):
        text, other = texts[doc] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        row, own = found[doc], tree(text)
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha(edited))
        assert row["fingerprint"] == own[0] + ":" + "/".join("-".join("".join(p) for p in s) for s in own[1])
        assert row["edited_fingerprint"].startswith(tree(edited)[0])
        assert row["near_edited"] == pytest.approx(likeness(own, tree(edited)))
        assert row["near_next"] == pytest.approx(likeness(own, tree(other)))


def test_exact_copies(spark, texts, folder):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[lower(text or "")].append(doc)
    want = {(doc, max(group), len(group), doc == max(group), sha(text)) for text, group in groups.items() for doc in group}
    assert {tuple(r) for r in queries.exact_copies(spark, folder).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == want


def test_even_shards(spark, texts, folder):
    rows = queries.even_shards(spark, folder).collect()
    sizes, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "bytes")
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[data].add(r["shard"])
    assert len(rows) == len(texts) and set(sizes) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in places.values())


def test_near_copies(spark, texts, folder):
    prints = {}
    for doc, text in texts.items():
        words = re.findall(SPACE, lower(text or ""))
        runs = [words[i:i + 3] for i in range(len(words) - 2)] or [words][:len(words)]
        hashes = [xxhash.xxh64(" ".join(run).encode(), seed=42).intdigest() for run in runs]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = min(root[a], root[b])
    assert {tuple(r) for r in queries.near_copies(spark, folder).collect()} == {
        (doc, f"{mark:016x}", root[doc]) for doc, mark in prints.items()}


def test_repeated_lines_that_are_frequent(spark, tmp_path):
    # Half of all lines are equal, so they are dealt over several tasks.
    rows = [(i, f"the same line everywhere\nwords of document {i} are {i * 7} and {i * 13}") for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(tuple(r) for r in queries.repeated_lines(spark, str(tmp_path)).collect())
    assert [r for r in found if r[1] == 0] == [(i, 0) for i in range(1, 300)]
