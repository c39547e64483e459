"""Text operators on small made-up rows, against plain restatements of what they promise."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import (decontaminate, hmm, lines, marks, packing, phrases, quality, rules, simhash, substring,
                           toxicity, warc)

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "té") for b in ("ban", "dor", "fel", "gim", "hup")]


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def own_word(*numbers: int) -> str:
    """A made-up word for some numbers, without digits, as lines are compared without their values."""
    return "x".join(map(str, numbers)).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, a shared passage, a long text, empty, NULL and repeated rows."""
    shared = prose(100, 60)
    texts = {0: prose(0, 80), 1: prose(0, 80), 2: f"{prose(2, 30)} {shared}", 3: f"{shared}\n{prose(3, 40)}",
             4: "", 5: None, 6: "One.", 7: prose(7, 5000), 8: " \n\t ", 9: prose(0, 80) + " extra"}
    rows = [(i, text, "en", "x", -1) for i, text in texts.items()] + [(None, shared, None, None, None), (0, texts[0], "en", "x", -1)]
    # columns named like the operators' own must do no harm
    return spark.createDataFrame(rows, "doc_id long, text string, fp string, score string, line long").cache()


def test_near_duplicate_groups_match_all_comparisons(docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = {row["doc_id"]: int(row["fingerprint"], 16) for row in found}
    groups = {row["doc_id"]: row["component_id"] for row in found}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                assert groups[a] == groups[b]
    assert groups[1] == 0 and groups[5] == groups[8] == 4 and prints[4] == 0


def test_crowded_blocks_give_the_same_links(spark, monkeypatch):
    prints = spark.createDataFrame([(int(x),) for x in np.random.default_rng(1).integers(0, 1 << 9, 60)], "fp long").distinct()
    few = simhash.components(simhash.near_pairs(prints)).collect()
    monkeypatch.setattr(simhash, "CROWDED", 2)
    assert sorted(simhash.components(simhash.near_pairs(prints)).collect()) == sorted(few)


def test_passages_go_where_an_earlier_document_has_them(docs):
    got = {(row["doc_id"], row["n_words"]): row for row in substring.remove_repeats(docs).collect()}
    first = {}
    for row in sorted(docs.where("doc_id is not null").distinct().collect(), key=lambda row: row["doc_id"]):
        words, gone = (row["text"] or "").split(), set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), row["doc_id"]) < row["doc_id"]:
                gone.update(range(i, i + 50))
        result = got[row["doc_id"], len(words)]
        assert result["n_removed"] == len(gone)
        assert result["text"] == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_repeated_lines_stay_once(spark):
    line = prose(5, 30)
    edited = line.replace(line.split()[3], "other", 1)
    rows = spark.createDataFrame([(1, f"{line}\n\nOnly here"), (2, f"{line.upper()}!\nnew"), (3, None), (4, "")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(rows).collect()} == {
        1: f"{line}\n\nOnly here", 2: "new", 3: None, 4: ""}
    assert lines.edit_distance(line.split(), edited.split(), 6) == sum(a != b for a, b in zip(line.split(), edited.split()))
    assert lines.edit_distance("abcd", "xbd", 3) == 2 and lines.edit_distance("abcd", "wxyz", 2) == 3


def lines_that_go(texts, similarity):
    """Lines (one per text) that an earlier one is linked to, by comparing all pairs."""
    words, group = [text.split() for text in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            limit = int((1 - similarity) * max(len(words[a]), len(words[b])) + 1e-9)
            if group[a] != group[b] and lines.edit_distance(words[a], words[b], limit) <= limit:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i for i, g in enumerate(group) if g != i}


@pytest.mark.parametrize("similarity, keys", [(0.8, 8), (0.8, None), (0.6, None)])
def test_similar_lines_match_all_comparisons(spark, similarity, keys):
    rng, texts = np.random.default_rng(3), []
    for length in [4, 5, 6, 9, 10, 14, 15, 20, 33, 60] * 3:
        line = rng.choice(WORDS, length).tolist()
        texts.append(" ".join(line))
        for _ in range(3):
            edited = list(line)
            for _ in range(rng.integers(1, int((1 - similarity) * length) + 3)):
                at = rng.integers(len(edited))
                edited[at:at + rng.integers(2)] = rng.choice(WORDS, rng.integers(2)).tolist()
                edited = edited or ["ka"]
            texts.append(" ".join(edited))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = lines_that_go(texts, similarity)
    assert 20 < len(expected) < 90
    assert {row["doc_id"] for row in lines.repeated_lines(rows, similarity, keys).collect()} == expected


def test_similar_lines_meet_beside_unlike_ones_with_the_same_words(spark):
    shared, texts = "zig zag zog", []
    for seed in range(30):
        line = f"{shared} {prose(seed, 17)}"
        texts += [line, line.replace(line.split()[-1], "other").replace(line.split()[-4], "another")]
    expected = lines_that_go(texts, 0.8)
    assert len(expected) >= 20
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row["doc_id"] for row in lines.repeated_lines(rows).collect()} == expected


def test_lines_with_as_many_edits_as_allowed_always_meet(spark):
    texts = []
    for seed in range(60):
        line = prose(seed + 400, 50).split()
        texts += [" ".join(line), " ".join(own_word(seed, at) if at % 5 == 2 else word for at, word in enumerate(line))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row["doc_id"] for row in lines.repeated_lines(rows).collect()} == set(range(1, 120, 2))


def test_marks_of_common_runs_stay_small(spark):
    def ids(batches):
        yield from marks.counted((np.repeat(np.uint32([7 << 20, 9 << 20, 11 << 20]), [1, 2, 5]) for _ in batches), 4096)

    found = marks.bitmaps(spark.range(1, numPartitions=1).mapInArrow(ids, marks.RUN_COLUMNS), lines.STEPS)
    assert [marks.marked(step, np.uint32([7 << 20, 9 << 20, 11 << 20])).tolist() for step in found[:3]] == [
        [False, True, True], [False, False, True], [False, False, False]]
    assert sum(step.nbytes for step in found) < 32_000_000


def test_few_marks_reach_the_driver_in_few_bytes(spark, monkeypatch):
    frames, sizes = type(spark.range(1)), []
    collect = frames.toArrow

    def to_arrow(df):
        table = collect(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(frames, "toArrow", to_arrow)
    runs = spark.range(1, numPartitions=1).mapInArrow(
        lambda batches: marks.counted((np.arange(1024, dtype=np.uint32) << np.uint32(22) for _ in batches), 4096), marks.RUN_COLUMNS)
    assert marks.marked(marks.bitmaps(runs, lines.STEPS)[0], np.uint32([1 << 22])).tolist() == [False]
    assert sum(sizes) < 1_000_000


def test_lines_with_many_common_keys_meet_once(spark):
    rows = [(line, [100 + line, *range(1000, 1030)], 1, line) for line in range(6)]
    met = lines._meetings(spark.createDataFrame(rows, "one long, keys array<long>, members long, component long"))
    pairs = [tuple(sorted((row["one"], row["two"]))) for row in met.where("not again").collect()]
    assert sorted(pairs) == [(a, b) for a in range(6) for b in range(a + 1, 6)]


def test_long_unlike_lines_are_told_apart_by_their_neighbouring_words():
    class Word(str):
        """A word that counts how often it is compared."""
        compared = 0
        __hash__ = str.__hash__

        def __eq__(self, other):
            Word.compared += 1
            return str.__eq__(self, other)

    rng = np.random.default_rng(8)
    one, two = ([Word(word) for word in rng.choice(WORDS, 1000)] for _ in range(2))
    assert lines.edit_distance(one, two, 200) == 201
    assert Word.compared < 20_000


def test_lines_of_other_lengths_with_too_many_own_words_are_not_compared(spark, monkeypatch):
    save, pairs = lines.saved, []

    def saved(df, purpose):
        df = save(df, purpose)
        if purpose == "line-pairs":
            pairs.append(df.count())
        return df

    monkeypatch.setattr(lines, "saved", saved)
    texts = []
    for seed in range(20):
        shared = " ".join(own_word(seed, at) for at in range(58))
        texts += [" ".join(own_word(100 + 2 * seed + more, at) for at in range(own)) + f" {shared}" for more, own in enumerate((22, 10))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert lines.repeated_lines(rows).count() == 0
    assert sum(pairs) <= 2


def test_lines_that_only_share_pairs_of_words_are_not_compared(spark, monkeypatch):
    save, tables = lines.saved, {}

    def saved(df, purpose):
        tables.setdefault(purpose, save(df, purpose))
        return tables[purpose] if purpose == "lines" else save(df, purpose)

    monkeypatch.setattr(lines, "saved", saved)
    rows = spark.createDataFrame([(seed, prose(seed + 800, 40)) for seed in range(60)], "doc_id long, text string")
    assert lines.repeated_lines(rows).count() == 0
    assert tables["lines"].where("size(keys) > 0").count() == 0


def test_bounds_of_the_edit_distance_hold():
    rng = np.random.default_rng(5)
    pairs = []
    for size in rng.integers(1, 40, 200):
        one = rng.integers(0, 20, size)
        two = np.delete(np.where(rng.random(size) < 0.1, 21, one), rng.integers(0, size))
        pairs.append((one, two if len(two) else one))
    (one, one_ends), (two, two_ends) = ((np.concatenate(side).astype(np.uint64) << np.uint64(56), np.cumsum([0, *map(len, side)])) for side in zip(*pairs))
    exact = np.array([lines.edit_distance(a.tolist(), b.tolist(), 99) for a, b in pairs])
    most = lines._few_edits(one, one_ends, two, two_ends)
    least = np.abs(lines._word_counts(one, one_ends) - lines._word_counts(two, two_ends)).sum(1) / 2
    assert (least <= exact).all() and (exact <= most).all() and (exact == most).mean() > 0.8


def test_similar_rows_of_numbers_are_linked(spark):
    texts = [f"{'7 ' * 12}{prose(seed, 8)}{end}" for seed in range(12) for end in ("", " total")]
    expected = lines_that_go([text.replace("7", "0") for text in texts], 0.8)
    assert len(expected) == 12
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row["doc_id"] for row in lines.repeated_lines(rows).collect()} == expected


def test_leaks_are_found_despite_two_replaced_words(spark):
    item = [f"w{i}" for i in range(20)]
    changed = ["X" if i in (6, 12) else word for i, word in enumerate(item)]
    spoilt = ["X" if i % 4 == 0 else word for i, word in enumerate(item)]
    rows = [(1, "a b " + ", ".join(changed)), (2, " ".join(spoilt)), (3, " ".join(item[:12])), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "short")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents, benchmark).collect()] == [(1, 7)]
    assert decontaminate.without_leaks(documents, benchmark).count() == 4
    assert decontaminate.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_archive_gives_back_every_page(spark, scratch):
    page = "<p>é</p>" * 30
    pages = spark.createDataFrame([(3, "http://a\r\nb", page), (1, None, page), (2, "u", "x"), (4, "v", "x"), (5, "w", None)],
                                  "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    records = {r["page_id"]: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert {i: r["payload"].decode() for i, r in records.items()} == {3: page, 1: page, 2: "x", 4: "x", 5: ""}
    assert (records[3]["record_type"], records[3]["refers_to"]) == ("revisit", 1)
    assert {records[i]["record_type"] for i in (1, 2, 4, 5)} == {"response"}
    assert records[3]["url"] == "http://a%0D%0Ab"


def test_packing_keeps_every_token_once(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, expected = Tokenizer.from_file(file), Counter()
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], np.uint32)
        expected.update((row["doc_id"], at // 2048, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                        for at in range(0, len(ids), 2048))
    placed = packing.pack(packing.pieces(docs, file)).collect()
    assert Counter(tuple(row[:5]) for row in placed) == expected
    ends = Counter()
    for row in sorted(placed, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 2048


def test_plan_is_near_the_bound_and_bounded_in_size():
    counts = Counter(np.random.default_rng(2).integers(1, 2049, 100_000).tolist())
    slots = packing.plan(counts)
    assert sum(slot.count for slot in slots) == sum(counts.values()) and len(slots) < 20_000
    sequences = max(slot.sequence + slot.count for slot in slots)
    assert sequences <= 1.02 * sum(length * count for length, count in counts.items()) / 2048


def test_likelihood_equals_the_sum_over_all_paths():
    model = hmm.HiddenMarkovModel(np.array([.7, .3]), np.array([[.9, .1], [.4, .6]]), np.array([[.5, .1], [.5, .9]]))
    one = sum(model.start[a] * model.emit[0, a] * model.move[a, b] * model.emit[1, b] for a in (0, 1) for b in (0, 1))
    got = model.log_likelihood(np.array([0, 1, 1]), np.array([0, 2, 3]))
    assert np.allclose(np.exp(got), [one, model.start @ model.emit[1]])
    first, moves, emissions, log = model.expected_counts(np.array([0, 1, 1]), np.array([0, 2, 3]))
    assert np.isclose(first.sum(), 2) and np.isclose(moves.sum(), 1) and np.allclose(emissions.sum(axis=1), [1, 2])
    assert np.isclose(log, np.log([one, model.start @ model.emit[1]]).sum())


def test_segments_give_the_counts_and_probability_of_whole_texts():
    rng = np.random.default_rng(3)
    model = hmm.HiddenMarkovModel.initial(np.full(12, 1 / 12), 3)
    sizes = [1, 255, 256, 257, 900, hmm.LONG, hmm.LONG + 1, 3 * hmm.LONG + 77]
    offsets = np.r_[0, np.cumsum(sizes)]
    symbols = rng.integers(0, 12, offsets[-1])
    logs, first, moves, emissions = [], np.zeros(3), np.zeros((3, 3)), np.zeros((12, 3))
    for a, b in zip(offsets, offsets[1:]):
        text, forward, scales = symbols[a:b], [], []
        for at, symbol in enumerate(text):
            state = (forward[-1] @ model.move if at else model.start) * model.emit[symbol]
            scales.append(state.sum())
            forward.append(state / scales[-1])
        logs.append(np.log(scales).sum())
        back = np.ones(3)
        for at in range(len(text) - 1, -1, -1):
            emissions[text[at]] += forward[at] * back
            if at:
                later = model.emit[text[at]] * back / scales[at]
                moves += forward[at - 1][:, None] * model.move * later
                back = model.move @ later
        first += forward[0] * back
    assert np.allclose(model.log_likelihood(symbols, offsets), logs)
    got = model.expected_counts(symbols, offsets)
    assert np.isclose(got[1].sum(), len(symbols) - len(sizes)) and np.isclose(got[0].sum(), len(sizes))
    for found, wanted in zip(got, (first, moves, emissions, sum(logs))):
        assert np.allclose(found, wanted, rtol=0.01)


def test_language_model_counts_and_base_score_follow_their_definitions(spark):
    texts = {i: " ".join(prose(i, 30).split()[:i % 30]).title() + (" only%d" % i) * (i % 3) for i in range(60)}
    trained = [i for i in texts if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(word for i in trained for word in [*texts[i].lower().split(), None])
    total = sum(counts.values())
    rows = hmm.score_held_out(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), rounds=2).collect()
    assert len(rows) == 60
    for row in rows:
        tokens = [*texts[row["doc_id"]].lower().split(), None]
        base = sum(math.log10((counts[t] + .5) / (total + .5 * (len(counts) + 1))) for t in tokens)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            row["doc_id"] not in trained, len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)


def test_language_model_handles_odd_rows(docs):
    rows = hmm.score_held_out(docs, rounds=1).collect()
    assert len(rows) == docs.count() and all(row["score"] < 0 for row in rows)
    assert {row["n_tokens"] for row in rows if row["doc_id"] in (4, 5, 8)} == {1}


def test_classifiers_learn_labels_and_take_odd_rows(spark, docs):
    # made-up insults and symbol noise mark the two labels
    rows = [(i, prose(i, 40) + (" zzgrob" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    rows = [(i, text if i % 4 else text.replace("a", "#%"), toxic, int(i % 4 > 0)) for i, text, toxic in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    texts, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")
    for module, column in ((toxicity, "toxic"), (quality, "quality")):
        truth = {row["doc_id"]: row[column] for row in labels.collect()}
        held = module.score_held_out(texts, labels).where("held_out").collect()
        assert sum(row["predicted"] == truth[row["doc_id"]] for row in held) >= 0.95 * len(held)
        odd = module.score_held_out(docs, labels.limit(0)).collect()
        assert len(odd) == docs.count() and {row["score"] for row in odd} == {0.5}


def test_rule_counts_follow_their_definitions(spark):
    text = "a b c d e # f\na b c d e\nx\nx\n\n\nlast & é"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {row["doc_id"]: row for row in rules.judge(rows, rows.limit(0)).collect()}
    assert tuple(got[1][name] for name in rules.COUNTS) == (17, 20, 2, 1, 10)
    assert got[2]["base_failed"] and not got[3]["kept"]


def test_every_trusted_document_counts(spark):
    rows = spark.range(20_100).selectExpr("id as doc_id", "concat('w', id) as text")
    assert not rules.log_ratios(rows, rows).any()


def plain_collocations(rows, least):
    """Collocations of ``rows`` (language and text), counted phrase by phrase."""
    counts, totals, found = Counter(), Counter(), []
    for lang, text in rows:
        small = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", small):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    often = {phrase: a for phrase, a in counts.items() if a >= least and len(phrase) > 2}
    for (lang, *words), a in often.items():
        score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words)) for l, r in [
            (counts[(lang, *words[:k])], counts[(lang, *words[k:])])])
        if not any(other[0] == lang and len(other) > len(words) + 1 and 100 * b >= 80 * a and any(
                list(other[i:i + len(words)]) == words for i in range(1, len(other) - len(words) + 1)) for other, b in often.items()):
            found.append((lang, " ".join(words), a, left, right, totals[lang], score))
    return found


def test_collocations_match_plain_counts_whatever_spaces_words_hold(spark):
    # made-up words with no-break, wide and control characters that part no words
    odd = np.array([*WORDS[:6], "Ka\u00a0lo", "mi\u2003nu", "\u3000", "re\x1cso", "\x85", "x\x1f", "ÉTÉ"])
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(odd, 40)) + rng.choice([". ", "\n", "\t", " "]) + " ".join(rng.choice(odd[:4], 9)) for _ in range(60)]
    rows = [((None, "en", "und")[i % 3], text) for i, text in enumerate(texts)] + [("en", None), ("fr", "")]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=5).collect()
    expected = plain_collocations(rows, 5)
    assert len(expected) > 50
    expected.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    ordered = sorted(found, key=lambda row: (row["lang"], row["rank"]))
    assert [tuple(row[name] for name in ("lang", "phrase", "a", "l", "r", "n", "score")) for row in ordered] == expected


@pytest.mark.parametrize("run", [simhash.near_duplicates, substring.remove_repeats, lines.remove_repeated_lines, hmm.score_held_out])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0).select("doc_id", "text")).count() == 0
