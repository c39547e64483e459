"""Exact duplicates, the hash tree and collocations, against plain restatements of what they promise."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import digest_index, manifest, marks, phrases

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, {}"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_documents(spark, extra: str = "digest string, tree string, place int"):
    """Made-up rows with copies, NULLs, a long text, distant ids and columns named like the operators' own."""
    rng = np.random.default_rng(4)
    words = ["ka", "Lo", "mí", "nu,", "re", "so.", "ta"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 9))), ["en", None, "de"][i % 3], ["b", "a", "é", None][i % 4 if i % 2 else 0], i)
            for i in range(320)]
    rows += [(7_000_000_000_000, "far", "en", "b", None), (-5, None, "en", "b", 0), (99_999, "one " * 40_000, "en", "lone", 1)]
    return spark.createDataFrame([(*row, "x", "y", 1) for row in rows], DOCUMENT.format(extra)).cache()


def test_newest_of_equal_texts_stays(spark):
    docs = made_up_documents(spark)
    holders = defaultdict(list)
    for row in docs.collect():
        holders[row["text"] or ""].append(row["doc_id"])
    expected = {(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in holders.items() for i in ids}
    assert {tuple(row) for row in digest_index.exact_duplicates(docs).collect()} == expected
    assert digest_index.exact_duplicates(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids_of_equal_texts(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (1, None), (2, "")], "doc_id long, text string")
    found = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in digest_index.exact_duplicates(docs).collect())
    assert found == Counter({(None, 3, 3, False): 1, (3, 3, 3, True): 2, (None, None, 1, True): 1, (1, 2, 2, False): 1, (2, 2, 2, True): 1})


def test_index_lasts_and_keeps_what_came_first(spark, scratch):
    def delivery(*rows):
        return digest_index.digests(spark.createDataFrame(rows, "doc_id long, text string"))

    index = digest_index.DigestIndex(spark, f"{scratch}/index", 4)
    index.add(delivery((1, "a"), (2, "a"), (3, "b")))
    index.close()
    index = digest_index.DigestIndex(spark, f"{scratch}/index", 4)
    for _ in range(2):
        index.add(delivery((8, "a"), (9, "c")))
    assert {(row["digest"], row["keep_id"]) for row in index.rows.collect()} == {(sha("a"), 2), (sha("b"), 3), (sha("c"), 9)}
    assert index.rows.count() == 3
    index.close()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for nodes in levels[:-1]:
        start = at // 16 * 16
        found.append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 16])))
        at //= 16
    return found


def test_hash_tree_matches_one_built_in_order(spark):
    docs = made_up_documents(spark).withColumnRenamed("digest", "received")
    rows = sorted(docs.collect(), key=lambda row: row["doc_id"])
    groups = defaultdict(list)
    for row in rows:
        values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
        groups[row["source"]].append((row["doc_id"], leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [levels_of([leaf for _, leaf in groups[name]]) for name in names]
    top, expected = levels_of([tree[-1][0] for tree in trees]), set()
    for number, name in enumerate(names):
        for at, (doc_id, leaf) in enumerate(groups[name]):
            path = siblings(trees[number], at) + siblings(top, number)
            expected.add((doc_id, leaf, trees[number][-1][0], top[-1][0], sha("".join(a + b for a, b in path))))
    found = manifest.verify_texts(docs, "text").collect()
    assert {tuple(row)[:5] for row in found} == expected and len(found) == len(rows)
    assert all(row["verified"] and row["folded_root"] == row["root"] for row in found)
    assert not any(row["verified"] for row in manifest.verify_texts(docs, "received").collect())


def test_hash_tree_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (None, "c", "x"), (2, "d", None)],
                                 "doc_id long, text string, source string").selectExpr("*", "source lang", "doc_id n_chars")
    found = manifest.verify_texts(docs, "text").collect()
    assert len(found) == 5 and len({row["root"] for row in found}) == 1
    # two of the three rows with id 1 differ; only one leaf can be in the tree
    assert sum(row["verified"] for row in found) in (3, 4)
    assert manifest.verify_texts(docs.limit(0), "text").count() == 0


def collocations_of(rows, least: int) -> set[tuple]:
    counts, total, found = defaultdict(Counter), Counter(), set()
    for row in rows:
        lang = row["lang"] or "und"
        total[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        covered = {phrase[i:j] for phrase, a in frequent.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                   if j - i < len(phrase) and 100 * a >= 80 * count[phrase[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase), count[phrase[:k]], count[phrase[k:]]))
        found |= {(lang, rank, phrase, -a, left, right, total[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:2000], 1)}
    return found


def test_collocations_match_plain_counts(spark):
    docs = made_up_documents(spark)
    docs = docs.union(docs.where("doc_id < 50"))
    expected = collocations_of(docs.collect(), 5)
    assert len(expected) > 30
    found = phrases.collocations(docs, least=5).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [10, 200, 10_000])
def test_trie_counts_survive_spills(capacity):
    rng, trie, total = np.random.default_rng(5), marks.IdTrie(capacity), Counter()
    given = [rng.zipf(1.3, 300).astype(np.uint32) * np.uint32(0x9E3779B9) for _ in range(20)]
    runs = [run for ids in given if (run := trie.add(ids))] + [trie.spill()]
    for ids, counts in runs:
        assert (np.diff(ids.astype(np.int64)) > 0).all()
        total.update(dict(zip(ids.tolist(), counts.tolist())))
    assert total == Counter(np.concatenate(given).tolist())
