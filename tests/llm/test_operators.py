"""Each corpus operator against a plain version of itself, on small made-up tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabkit.llm import archive, decontaminate, near_duplicates, packing, quality_model, quality_rules
from tabkit.llm import quotations, repeated_passages, secrets, toxicity, words

SPACE = r"[^\x20\x09-\x0D]+"


def _prose(seed: int, n: int) -> str:
    """Invented words, parted by several kinds of white space."""
    rng = np.random.default_rng(seed)
    return "".join(f"w{k}ü"[: 2 + k % 3] + str(k) + "  \n\t "[k % 5] for k in rng.integers(0, 5000, n))


BASE = _prose(1, 160)
#: Odd rows: null and empty texts, a null id, exact and near copies, short and repeated texts.
DOCS = [
    (1, BASE),
    (2, BASE),
    (3, BASE.replace("w", "v", 1)),
    (4, _prose(2, 70) + " " + BASE[: len(BASE) // 2]),
    (5, None),
    (6, ""),
    (7, " \n "),
    (8, "two words"),
    (9, "Two  words"),
    (10, "a b c d " * 60),
    (11, _prose(3, 9000)),
    (12, "x" * 50_000),
    (None, BASE),
]


@pytest.fixture(scope="module")
def docs(spark):
    # columns of the same names as the operators' own
    return spark.createDataFrame([(i, t, "a", 0) for i, t in DOCS], "doc_id long, text string, n_words string, score int")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_words_match_a_regular_expression():
    texts = [t for _, t in DOCS]
    found = words.split_words(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        part = slice(found.bounds[i], found.bounds[i + 1])
        got = [found.data[a:b].tobytes().decode() for a, b in zip(found.starts[part], found.ends[part])]
        assert got == re.findall(SPACE, text or "")


def test_passages_of_items(spark, docs, nothing):
    items = [("a", " ".join(BASE.split()[20:40])), ("b", "two, WORDS!"), (None, "zzz"), ("c", None)]
    items = spark.createDataFrame(items, "item_id string, text string")
    for block in (32_000_000, 60):  # one block of items, and several
        found = _by_id(decontaminate.find_test_passages(docs, items, block_chars=block))
        assert len(found) == len(DOCS)
        assert found[8].item_ids == found[9].item_ids == ["b"] and (found[8].starts, found[8].ends) == ([0], [2])
        assert found[1].item_ids == ["a"] and found[1].ends[0] - found[1].starts[0] >= 20
        assert found[5].n_words == found[6].n_words == 0 and not found[11].item_ids
    assert decontaminate.find_test_passages(nothing, items).count() == 0
    assert not any(r.contaminated for r in decontaminate.contamination(decontaminate.find_test_passages(docs, items.limit(0))).collect())


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]+") == ("all",)
    assert secrets.trigram_query("abcd[0-9]") == ("and", (("has", "abc"), ("has", "bcd")))
    assert secrets.trigram_query("(abc|x)y*") == ("all",)


def test_secrets_are_found_and_masked(spark):
    # credentials made up for this test
    texts = ["ü PassWord = 'abcdef12' x", "token: abc", "AKIA" + "A" * 16 + " " + "0" * 24, None, "", "secret=" + "ab" * 15]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in _by_id(secrets.find_secrets(docs)).items()}
    assert spans == {
        0: [("assign", 2, 22)],
        1: [],
        2: [("access", 0, 20), ("hex", 21, 45)],
        3: [],
        4: [],
        5: [("assign", 0, 37), ("hex", 7, 37)],
    }
    masked = _by_id(secrets.redact_secrets(docs))
    assert masked[0].text == "ü [secret]' x" and masked[5].text == "[secret]" and masked[3].text is None


def test_window_lengths_double():
    assert repeated_passages.window_lengths(50, 12) == [13, 25, 50]
    assert repeated_passages.window_lengths(200, 12) == [13, 25, 50, 100, 200]
    assert repeated_passages.window_lengths(1, 12) == [1, 1]


@pytest.mark.parametrize("window", [1, 3, 50, 130, 1000])
def test_repeated_passages(docs, nothing, window):
    first: dict = {}
    split = {i: re.findall(SPACE, t or "") for i, t in DOCS if i}
    for i, w in split.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    got = _by_id(repeated_passages.remove_repeated_passages(docs, window))
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_removed, got[i].kept_sha256) == (len(gone), hashlib.sha256(kept.encode()).hexdigest()), i
    assert got[None].n_removed == 0
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    sets = {}
    for i, t in DOCS:
        w = re.findall(SPACE, (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(i for i in sets if i):
        for b in sorted(i for i in sets if i):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[b] = root[a]
    got = _by_id(near_duplicates.link_near_duplicates(docs, 0.85))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates.link_near_duplicates(nothing).count() == 0


def test_texts_four_fifths_alike_are_linked(spark):
    words = [f"w{k}" for k in range(104)]
    edited = words[:30] + ["x"] + words[31:60] + ["y"] + words[61:]  # 90 of 110 shingles
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates.link_near_duplicates(docs).collect()] == [1, 1]


def test_differently_edited_copies_join_their_original(spark):
    """The copies are like the original (0.86), but not like each other."""
    rng = np.random.default_rng(4)
    original = [f"w{k}" for k in range(204)]
    texts = [original]
    for i in range(1000):
        copy = list(original)
        for third, place in enumerate(rng.integers(5, 60, 3)):
            copy[67 * third + place] = f"edit{i}x{third}"
        texts.append(copy)
    rng.shuffle(texts)
    # pages of one template: only every other two are near copies
    template = [f"t{k}" for k in range(180)]
    for i in range(300):
        texts.append(template + [f"own{i // 2}x{k}" for k in range(40)] + [f"end{i}"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {i: r.component_id for i, r in _by_id(near_duplicates.link_near_duplicates(docs, 0.85)).items()}
    assert got == {i: 0 if i < 1001 else i - (i - 1001) % 2 for i in range(1301)}


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://a/{i} b", f"<p>{'ü' * (i % 7)}</p>" * 50) for i in range(40)] + [(40, None, None), (41, "x", ""), (None, "y", "z")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = archive.write_archives(frame, f"file://{tmp_path}/warc", sample_bytes=2000)
    got = {r.page_id: r for r in archive.read_archives(files).collect()}
    last = {}
    for i, _, html in pages[:-1]:
        last[html or ""] = i
    for i, _, html in pages[:-1]:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), digest)
        assert got[i].refers_to == (None if last[html or ""] == i else last[html or ""])
        assert got[i].record_type == ("response" if last[html or ""] == i else "revisit")
    assert got[None].record_type == "response"
    assert archive.read_archives(archive.write_archives(frame.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_packing_keeps_every_token(docs, nothing):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = packing.default_tokenizer()
    coder = Tokenizer.from_file(path)
    ids = {i: np.array([*coder.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in DOCS}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, with_ids=True).collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: b"".join(x for _, x in sorted(p)) for i, p in pieces.items()} == {i: x.tobytes() for i, x in ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert packing.pack_documents(nothing, path).count() == 0


def test_sequences_are_nearly_full():
    # as in prose: the longer, the rarer
    histogram = np.r_[0, (20_000 * 0.9 ** np.arange(64)).astype(int)]
    slots = packing.plan_sequences(histogram)
    used = np.zeros(65, int)
    for s in slots:
        used[s.step] += s.repeats * s.times
    assert (used == histogram).all()
    n = max(s.sequence + s.repeats for s in slots)
    assert (histogram * np.arange(65)).sum() >= 0.98 * 64 * n


def test_quality_measures(docs, nothing):
    got = _by_id(quality_rules.measure(docs))
    for i, t in DOCS:
        w = re.findall(SPACE, t or "")
        seen = defaultdict(list)
        for k in range(len(w) - 2):
            seen[tuple(w[k : k + 3])].append(k)
        again = {k + j for at in seen.values() if len(at) > 1 for k in at for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(SPACE, x)]
        assert (got[i].n_words, got[i].n_repeat_words, got[i].n_dup_lines) == (len(w), len(again), len(lines) - len(set(lines)))
    assert quality_rules.judge_quality(nothing).count() == 0


def test_votes_that_agree_outweigh_one_that_does_not():
    clean, junk = [2, 2, 2, 2], [0, 0, 2, 2]
    fitted = quality_rules.fit_accuracies([(clean, 900), (junk, 80), ([2, 2, 2, 0], 5)])
    assert fitted.odds(clean) > 0 > fitted.odds(junk)


def _labelled(spark, telling: str):
    """Made-up prose, of which every third text has the telling word."""
    rows = [(i, _prose(i + 10, 40) + (f" {telling}" * 5 if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return frame.select("doc_id", "text"), frame


def test_quality_model_on_held_out_texts(spark, docs):
    texts, labels = _labelled(spark, "###junk###")
    model = quality_model.train_quality(texts, labels.selectExpr("doc_id", "1 - label as quality"))
    got = quality_model.score_quality(texts, model).join(labels, "doc_id").where("crc32(string(doc_id)) % 5 = 0").collect()
    assert sum((r.score > 0.5) == (r.label == 0) for r in got) > 0.95 * len(got)
    assert quality_model.score_quality(docs, model).where("score between 0 and 1").count() == len(DOCS)


def test_toxic_words_are_found_behind_odd_spelling(spark, docs):
    texts, labels = _labelled(spark, "idiot")
    letters = toxicity.character_model(texts.limit(0).unionAll(spark.createDataFrame([(0, "an idiot is an idiot " * 50)], texts.schema)))
    # deliberately obfuscated spellings
    for odd in ("1d10t", "i.d.i.o.t", "idiiiiot", "IDI0T"):
        assert toxicity.decode(odd, letters) == "idiot"
    model = toxicity.train_toxicity(texts, labels.selectExpr("doc_id", "label as toxic"), letters)
    tries = [(0, "what an 1d10t"), (1, "such an i d i o t here"), (2, "what a day"), (3, None)]
    got = _by_id(toxicity.score_toxicity(spark.createDataFrame(tries, "doc_id long, text string"), letters, model))
    assert got[0].score > 0.5 and got[1].score > 0.5 and got[2].score < 0.3 and got[3].score < 0.3
    assert toxicity.score_toxicity(docs, letters, model).count() == len(DOCS)
    # deliberately obfuscated spellings
    odd = ["idio7", "idioot", "i--d--i--o--t", "i - d - i - o - t", "id!o7,", "idiot!"]
    tries = spark.createDataFrame([(i, f"such an {x} here") for i, x in enumerate(odd)], "doc_id long, text string")
    assert {odd[r.doc_id] for r in toxicity.score_toxicity(tries, letters, model).where("score > 0.5").collect()} == set(odd)


def test_rare_words_tell(spark):
    """Sixty invented insults, each in less than 2% of the toxic texts."""
    insults = [f"{a}{b}{c}on" for a in "bdgk" for b in "aeu" for c in "lmnrs"]
    rows = [(i, f"{_prose(i, 8)} " + (insults[i // 4 % 60] if i % 4 == 0 else "fine"), int(i % 4 == 0)) for i in range(4800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    letters = toxicity.character_model(docs)
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), letters)
    assert len(model[0]) >= 55
    tries = spark.createDataFrame([(i, f"what a {x}") for i, x in enumerate([*insults, "day"])], "doc_id long, text string")
    high = {r.doc_id for r in toxicity.score_toxicity(tries, letters, model).where("score > 0.5").collect()}
    assert len(high) >= 55 and 60 not in high


def test_quotes_link_replies(spark):
    # made-up messages
    mails = [
        (1, "Shall we meet?\nAt noon."),
        (2, "> Shall we meet?\n> At noon.\nYes."),
        (3, ">> Shall we meet?\n> yes.\nGood."),
        (4, "Something else."),
        (5, None),
        (6, "> never written\nHello"),
    ]
    got = {r.message_id: r for r in quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.reply_to, r.quote_levels) for i, r in got.items()} == {
        1: (1, None, 0),
        2: (1, 1, 1),
        3: (1, 2, 2),
        4: (4, None, 0),
        5: (5, None, 0),
        6: (6, None, 1),
    }
    assert got[3].text == "Good." and got[5].text is None


def test_equal_messages_are_told_apart(spark):
    # made-up messages
    mails = [
        (1, "Shall we meet?"),
        (2, "> Shall we meet?\nThanks!"),
        (11, "The files are here."),
        (12, "> The files are here.\nThanks!"),
        (13, ">> Shall we meet?\n> Thanks!\nAt noon."),
        (14, ">> The files are here.\n> Thanks!\nAll of them."),
        (20, "Hello"),
        (21, "> Hello\nHow are you?"),
        (30, "Hello"),
        (31, "> Hello\nWho is it?"),
    ]
    got = quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to) for r in got} == {
        1: (1, None), 2: (1, 1), 13: (1, 2),
        11: (11, None), 12: (11, 11), 14: (11, 12),
        20: (20, None), 21: (20, 20), 30: (30, None), 31: (30, 30),
    }


def test_a_very_common_passage_has_its_last_author(spark):
    # made-up messages, in more parts than one
    mails = [(i, "Hello" if i % 50 == 0 else "> Hello") for i in range(3000)]
    got = quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {i: i - i % 50 if i % 50 else None for i in range(3000)}


def test_deeper_quotes_link_if_the_answered_message_is_missing(spark):
    # made-up messages
    mails = [(1, "Shall we meet?"), (2, None), (3, ">> Shall we meet?\n> lost\nAt noon.")]
    got = quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {1: None, 2: None, 3: 1}
