"""Coding, packing, near-duplicates, models and toxicity against other libraries and brute force."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millstream.llm import language_model, packing, quality_model, sentencepieces, simhash, toxicity


def test_pieces_agree_with_the_reference_library(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizers}/piece_bpe_32k.model"
    reference = SentencePieceProcessor(model_file=path)
    whole = sentencepieces.build_tokenizer(sentencepieces.read_model(path))
    for row in sentencepieces.encode_documents(docs, path).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row["text"] or ""
        assert row["ids"] == reference.encode(text)
        assert row["same_ids"] and row["restored"]
        if text:
            assert whole.encode(text, add_special_tokens=False).ids == row["ids"]
            assert whole.decode(row["ids"]) == text


def test_packed_pieces_hold_every_token_once(docs, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    reference = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).toPandas()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= packing.CAPACITY
    for row in docs.where("doc_id IS NOT NULL").collect():
        own = pieces[pieces["doc_id"] == row["doc_id"]].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*reference.encode(row["text"] or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert (own["doc_tokens"] == len(ids)).all()


def test_added_tokens_in_a_text_keep_their_ids(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    reference, encoding = Tokenizer.from_file(path), packing.byte_level_encoding(path)
    markers = [token.content for token in reference.get_added_tokens_decoder().values()]
    assert markers
    for marker in markers:
        # Made-up texts with the marker inside, at both ends, doubled and cut short.
        for text in (f"one {marker} two", f"{marker}one  {marker}", f"a\n{marker}{marker} b", f"{marker[:-1]} c"):
            assert encoding.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def test_differencing_adds_windows_until_all_fit():
    assert sorted(map(sorted, packing.balanced_windows([60, 60, 60], 100))) == [[0], [1], [2]]
    sizes = np.random.default_rng(1).integers(1, 300, 400).tolist()
    windows = packing.balanced_windows(sizes, 1024)
    assert sorted(k for items in windows for k in items) == list(range(400))
    filled = [sum(sizes[k] for k in items) for items in windows]
    assert max(filled) <= 1024 and max(filled) - min(filled) < 20
    assert packing.balanced_windows([], 10) == []


def _brute_components(bits: np.ndarray, distance: int) -> list[int]:
    root = list(range(len(bits)))
    for i in range(len(bits)):
        for j in np.flatnonzero(np.bitwise_count(bits[i] ^ bits[: i + 1]) <= distance):
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    return root


@pytest.fixture(scope="module")
def close_bits() -> np.ndarray:
    """Distinct random fingerprints and chains of small changes to some of them."""
    random = np.random.default_rng(5)
    bits = [int(b) for b in random.integers(0, 1 << 63, 150, dtype=np.uint64)]
    for start in range(0, 150, 15):
        last = bits[start]
        for _ in range(12):
            for bit in random.integers(0, 64, random.integers(1, 6)):
                last ^= 1 << int(bit)
            bits.append(last)
    return np.array(sorted(set(bits)), np.uint64)


def test_tiles_find_every_component(close_bits, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    assert simhash.connected(np.zeros(len(close_bits)), close_bits, 3).tolist() == _brute_components(close_bits, 3)


@pytest.mark.parametrize("group_rows", [simhash.GROUP_ROWS, 1])
def test_links_join_up_across_groups(spark, close_bits, group_rows, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)  # 1: every shared block counts as crowded
    rows = [(k, int(b)) for k, b in enumerate(close_bits.view(np.int64))]
    nodes = spark.createDataFrame(rows, "node long, bits long")
    found = {r["node"]: r["component"] for r in simhash.components(simhash.near_links(nodes, 3)).collect()}
    assert [found.get(k, k) for k in range(len(rows))] == _brute_components(close_bits, 3)


def test_chains_and_stars_are_joined_in_few_stages(spark):
    """Each stage writes files for every task, however few links there are."""
    chain, star = [(k + 1, k) for k in range(40)], [(k, 100) for k in range(101, 160)]
    links = spark.createDataFrame([*chain, *chain, *star, (205, 203), (205, 201)], "a long, b long").repartition(4)
    tracker, stages = spark.sparkContext.statusTracker(), []
    for group, linked in (("all links", links), ("star", links.where("b = 100"))):
        spark.sparkContext.setJobGroup(group, group)
        found = sorted(map(tuple, simhash.components(linked).collect()))
        spark.sparkContext.setJobGroup("", "")
        expected = [(k, 0) for k in range(1, 41)] + [(k, 100) for k in range(101, 160)] + [(203, 201), (205, 201)]
        assert found == [x for x in expected if group != "star" or x[1] == 100]
        run = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        stages.append(sum(tracker.getStageInfo(s) is not None and tracker.getStageInfo(s).numCompletedTasks > 0 for s in run))
    assert stages[1] <= 8
    assert stages[0] <= 60


def test_one_of_each_near_duplicate_stays(docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found[10] == 0 and found[30] == found[40] == 20  # copies; texts without words
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 0, 20, 50, 60, 70, 80, 90}


def test_trees_learn_an_interaction():
    random = np.random.default_rng(2)
    rows = random.random((3000, len(quality_model.STATISTICS)))
    label = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = quality_model.fit(rows[:2000], label[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == label[2000:]).mean() > 0.95


def test_models_without_labels_score_all_rows_alike(docs, nothing, no_labels):
    model = quality_model.train(docs, no_labels)
    scores = quality_model.score_documents(docs, model).collect()
    assert len(scores) == docs.count() and {r["score"] for r in scores} == {0.5}
    assert quality_model.keep_good(docs, model).columns == docs.columns
    assert quality_model.score_documents(nothing, model).count() == 0
    characters = toxicity.character_model(docs)
    assert toxicity.learn_lexicon(docs, no_labels, characters) == {}
    assert {r["score"] for r in toxicity.score_documents(docs, characters, {}).collect()} == {0.0}


def test_disguised_words_are_restored_and_scored(spark):
    # Made-up mild insults in made-up sentences; only these sentences carry the label.
    plain = ["the weather is fine and the road is clear", "a loser would say stupid things about the idiot"]
    docs = spark.createDataFrame([(k, f"{plain[k % 2]} today") for k in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    model = toxicity.character_model(docs)
    lexicon = toxicity.learn_lexicon(docs, labels, model)
    odd = ["you 1d10t", "you i d i o t", "you i.d.i.o.t!", "what an idiooooot", "$tup1d", "the fine road", None, "4 2 1 0"]
    rows = spark.createDataFrame([*enumerate(odd)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(rows, model, lexicon).collect()}
    assert [scores[k] >= 0.5 for k in range(len(odd))] == [True] * 5 + [False] * 3


def test_tiles_of_unlike_bit_counts_are_never_compared(monkeypatch):
    bits = np.array([0, 1, 3, 2**20 - 1, 2**21 - 1, 2**50 - 1], np.uint64)
    compared = []
    monkeypatch.setattr(simhash, "_merge", lambda root, a, b: compared.extend(zip(a, b)) or root)
    count = simhash.np.bitwise_count
    seen = []
    monkeypatch.setattr(simhash.np, "bitwise_count", lambda x: seen.append(len(x)) or count(x))
    simhash.connected(np.array([1, 1, 1, 1, 1, 1]), bits, 3)
    assert {(int(a), int(b)) for a, b in compared if a != b} >= {(0, 1), (3, 4)}
    assert sum(seen[1:]) == 3 * 3 + 2 * 2 + 1  # of 36 pairs, only those of tiles that may hold a near one


def readings(word: str) -> list[tuple[str, float]]:
    """Every plain reading of a disguised word with the cost of its disguise, one by one."""
    if not word:
        return [("", 0.0)]
    run = len(word) - len(word.lstrip(word[0]))
    options = [("", toxicity.SET_APART)] if word[0] in toxicity.SEPARATORS else []
    options += [("", toxicity.SET_APART), (" ", toxicity.NEXT_WORD)] * (word[0] == " ")
    for letter in toxicity.LOOKALIKES.get(word[0], word[0]) if not options else "":
        cost = toxicity.REPLACED * (letter != word[0]) + toxicity.REPEATED * (run > 2)
        options += [(letter, cost + toxicity.UNDOUBLED * (run == 2))] + [(2 * letter, cost)] * (run > 1)
    return [(text + rest, cost + more) for text, cost in options for rest, more in readings(word[run:])]


@pytest.fixture(scope="module")
def letters(spark):
    """A character model of made-up prose that has the words to be restored."""
    text = "you are such a stupid idiot and a loser but the idiot is not a stupid loser at all " * 50
    return toxicity.character_model(spark.createDataFrame([(1, text)], "doc_id long, text string"))


@pytest.mark.parametrize("word", ["1d10t", "st00pid", "i.d.i.o.t", "looooser", "!diot", "s t u p i d", "a l o s e r", "5tt|"])
def test_restored_word_is_the_likeliest_of_all_readings(letters, word):
    def likelihood(text: str, cost: float) -> float:
        c = [0, 0, *(0 if x == " " else ord(x) - 96 for x in text), 0]
        return cost + sum(letters[c[k], c[k + 1], c[k + 2]] for k in range(len(c) - 2))

    best = toxicity.restore_word(word, letters.tolist())
    found = {text: likelihood(text, cost) for text, cost in sorted(readings(word), key=lambda r: r[1])}
    assert found[best] == pytest.approx(max(found.values()))


@pytest.mark.parametrize(
    ("text", "words"),
    [("sttupid", "stupid"), ("iddiot", "idiot"), ("!diot", "idiot"), ("i d i o t.", "idiot"), ("l o s e r!", "loser"),
     ("such a l o s e r", "loser"), ("s t u p i d i d i o t", "stupid idiot"), ("good", "good")],
)
def test_disguised_words_are_restored(letters, text, words):
    assert set(words.split()) <= toxicity.Restorer(letters).words(text)


def plain_losses(rows: list[tuple], target: set, halves: dict, encoding) -> dict:
    """(target loss, background loss) per token of each text, by plain counts of the other half."""
    ids = {i: encoding.encode(text) for i, text in rows}
    known = len({t for i in ids for t in ids[i]})
    out = {}
    for i, _ in rows:
        losses = []
        for chosen in (target, set(ids)):
            others = [[None, *ids[k]] for k in ids if halves[k] != halves[i] and k in chosen]
            pairs = Counter(p for o in others for p in pairwise(o))
            before, single = Counter(p[0] for p in pairs.elements()), Counter(p[1] for p in pairs.elements())
            total = 0.0
            for b, t in pairwise([None, *ids[i]]):
                alone = (single[t] + 1) / (single.total() + known)
                total -= math.log(0.7 * pairs[b, t] / max(before[b], 1) + 0.3 * alone)
            losses.append(total / max(len(ids[i]), 1))
        out[i] = losses
    return out


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts of two kinds: rows below 200 speak of presses, the others of gardens."""
    rng = random.Random(7)
    kinds = (["press", "warm", "steel", "runs", "oil"], ["garden", "rose", "grows", "rain", "soil"])
    shared = ["the", "a", "today", "and", "is", "was"]
    texts = [" ".join(rng.choice(kinds[k // 200] + shared) for _ in range(40)) for k in range(400)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("in_target", F.lit(1)).cache()


def test_portions_hold_all_tokens_and_few_at_a_time(monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS", 10)
    ids = [np.arange(n, dtype=np.uint16) for n in (4, 0, 5, 3, 25, 0, 1, 2)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array([i.tobytes() for i in ids])], ["row", "ids"])
    portions = list(language_model.in_portions([batch, batch.slice(0, 0)]))
    assert [r for part, _, _ in portions for r in part.column(0).to_pylist()] == list(range(8))
    assert np.array_equal(np.concatenate([tokens for _, _, tokens in portions]), np.concatenate(ids))
    assert all(len(tokens) == sizes.sum() and sizes[:-1].sum() <= 10 for _, sizes, tokens in portions)


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_losses_equal_plain_counts_however_pairs_are_looked_up(corpus, tokenizers, common):
    tokenizer, rows = f"{tokenizers}/byte_bpe_50k.json", corpus.where("doc_id % 10 = 0")
    encoded = language_model.encode(rows, tokenizer)
    found = language_model.score_documents(encoded, language_model.train(encoded, rows.where("doc_id < 100")), common).collect()
    halves = {r[0]: r[1] for r in rows.select("doc_id", language_model.half_of()).collect()}
    texts = [(r["doc_id"], r["text"]) for r in rows.collect()]
    expected = plain_losses(texts, {i for i in halves if i < 100}, halves, packing.byte_level_encoding(tokenizer))
    assert len(found) == len(expected) and len(set(halves.values())) == 2
    for row in found:
        assert [row["target_loss"], row["background_loss"]] == pytest.approx(expected[row["doc_id"]])


def test_loss_difference_tells_how_a_text_reads_not_whether_it_was_counted(corpus, tokenizers):
    encoded = language_model.encode(corpus, f"{tokenizers}/byte_bpe_50k.json")
    models = language_model.train(encoded, corpus.where("doc_id < 100"))
    score = {r["doc_id"]: r["difference"] for r in language_model.score_documents(encoded, models).collect()}
    counted, alike, others = ([score[i] for i in range(k, k + n)] for k, n in ((0, 100), (100, 100), (200, 200)))
    assert max(counted + alike) < min(others)
    above = sum(a > b for a in counted for b in alike) / len(counted) / len(alike)
    assert 0.35 < above < 0.65


def test_losses_of_odd_rows(docs, nothing, tokenizers):
    tokenizer = f"{tokenizers}/byte_bpe_50k.json"
    encoded = language_model.encode(docs, tokenizer)
    rows = language_model.score_documents(encoded, language_model.train(encoded, nothing)).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == docs.count()
    assert found[0][1:] == found[10][1:]
    assert (found[20]["n_tokens"], found[20]["difference"]) == (found[30]["n_tokens"], found[30]["difference"]) == (0, 0)
    empty = language_model.encode(nothing, tokenizer)
    assert language_model.score_documents(empty, language_model.train(empty, nothing)).count() == 0
