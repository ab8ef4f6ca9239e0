"""Text operators against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from groundhum.llm import (chat, content_sort, exchange, jaccard, packing, phrases, suffixes, templates,
                           token_counts, toxicity)
from row_comparison import duck

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, part int, keep_id string"  # two columns that operators use themselves


def _texts() -> list[tuple]:
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "a b c d", "x" * 400, "ab" * 200]
    for i in range(30):
        words = [word() for _ in range(rng.randint(5, 120))]
        if i % 3 == 0:
            at, cut = rng.randrange(len(words)), rng.randint(5, 50)
            words[at:at] = passage[cut - 5: cut + rng.randint(5, 20)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    base = [word() for _ in range(200)]
    for i in range(12):
        changed = list(base)
        for at in rng.sample(range(200), i // 2):
            changed[at] = word()
        texts.append(" ".join(changed))
    texts += [texts[10], texts[10].upper(), texts[12], " ".join(base * 40)]
    return [(i, t, 7, "other") for i, t in enumerate(texts)] + [(5, texts[20], 7, None), (None, texts[21], 7, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _covered(items: list, size: int, earlier) -> list[bool]:
    gone = [False] * len(items)
    for at in range(len(items) - size + 1):
        if earlier(at):
            gone[at: at + size] = [True] * size
    return gone


def test_phrases_match_a_plain_search(docs, empty):
    rows = [(i, WORD.findall(t or "")) for i, t, *_ in _texts()]
    holder: dict[tuple, int] = {}
    for i, words in rows:
        for at in range(len(words) - 12 if i is not None else 0):
            key = tuple(words[at: at + 13])
            holder[key] = min(i, holder.get(key, i))
    want = []
    for i, words in rows:
        gone = _covered(words, 13, lambda at: i is not None and holder[tuple(words[at: at + 13])] < i)
        want.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    got = [tuple(r) for r in phrases.remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(w[2] for w in want) > 100
    assert phrases.remove_repeats(empty).count() == 0


def test_suffixes_match_a_plain_search(docs, empty):
    rows = [(i, (t or "").encode()) for i, t, *_ in _texts()]
    holder: dict[bytes, int] = {}
    for i, text in rows:
        for at in range(len(text) - 99 if i is not None else 0):
            holder[text[at: at + 100]] = min(i, holder.get(text[at: at + 100], i))
    want = []
    for i, text in rows:
        seen: set[bytes] = set()

        def earlier(at):
            piece = text[at: at + 100]
            known = piece in seen or (i is not None and holder[piece] < i)
            seen.add(piece)
            return known and i is not None

        gone = _covered(list(text), 100, earlier)
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        want.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    got = [(*r[:4], bytes(r[4])) for r in suffixes.remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert suffixes.remove_repeats(empty).count() == 0


def test_runs_merge_in_order():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 9))) for _ in range(n)) for n in (5, 0, 9, 1, 30)]
    coded = [[(t, suffixes.common_prefix(t, run[i - 1], 0) if i else 0) for i, t in enumerate(run)] for run in runs]
    origin, shared = suffixes.merge_runs([iter(run) for run in coded])
    heads = [iter(run) for run in runs]
    merged = [next(heads[r]) for r in origin]
    assert merged == sorted(t for run in runs for t in run)
    assert shared[1:] == [suffixes.common_prefix(a, b, 0) for a, b in zip(merged, merged[1:])]


def test_near_duplicates_match_all_pairs(docs, empty):
    ids, sets = [i for i, *_ in _texts()], []
    for _, t, *_ in _texts():
        words = WORD.findall((t or "").translate(LOWER))
        sets.append({tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    part = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                part = [part[b] if p == part[a] else p for p in part]
    lowest = [min((i for i, q in zip(ids, part) if q == p and i is not None), default=None) for p in part]
    got = [tuple(r) for r in jaccard.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()]
    assert sorted(got, key=repr) == sorted(((i, len(s), low) for i, s, low in zip(ids, sets, lowest)), key=repr)
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(
        (i for i, low in zip(ids, lowest) if i is None or i == low), key=repr)
    assert jaccard.near_duplicates(empty).count() == 0


def test_repeated_and_missing_ids_do_not_change_links(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    half = [" ".join(words("same", 2500) + words(name, 2500)) for name in "ab"]
    alike = [" ".join(words("long", 3000) + words(name, 100)) for name in "cde"]
    rows = [(1, half[0]), (1, half[0]), (2, half[1]), (2, half[1]), (2, half[1]), (None, alike[0]), (None, alike[0]),
            (None, alike[1]), (3, alike[2]), (3, "another text with the same id")]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in rows], DOCS).repartition(3)
    got = sorted(((r.doc_id, r.component_id) for r in jaccard.near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(1, 1)] * 2 + [(2, 2)] * 3 + [(3, 3)] * 2 + [(None, 3)] * 3, key=repr)


@pytest.mark.parametrize("block", [2, 1_000])
def test_members_of_a_meeting_are_compared_across_components(spark, block):
    rng = np.random.default_rng(5)
    rows = []
    for key, members in enumerate([9, 2, 1, 14]):
        base = rng.integers(-2**62, 2**62, 16)
        for name in rng.choice(20, members, replace=False).tolist():
            bits = base.copy()
            bits[: name % 4] ^= 0b1011  # three cells differ in each changed number
            rows.append((key, name, name % 3, 30 + name % 5 * 4, members, bits.tolist()))
    want = set()
    for x in rows:
        for y in rows:
            differ = sum((p ^ q).bit_count() for p, q in zip(x[5], y[5]))
            if (x[0] == y[0] and x[1] < y[1] and x[2] != y[2] and 9 * differ <= x[3] + y[3]
                    and 100 * min(x[3], y[3]) >= 80 * max(x[3], y[3])):
                want.add((x[1], y[1], x[3], y[3]))
    members = spark.createDataFrame(
        rows, "key long, class long, component long, n_shingles long, members long, bitmap array<long>")
    assert want and {tuple(r) for r in jaccard._alike_but_apart(members, block).collect()} == want


def test_pairs_that_meet_often_are_compared_once(spark):
    rows = [(key, name, name, 60, 30, [5] * 16) for key in range(40) for name in range(30)]
    members = spark.createDataFrame(
        rows, "key long, class long, component long, n_shingles long, members long, bitmap array<long>")
    assert jaccard._alike_but_apart(members).count() == 30 * 29 // 2
    assert jaccard._alike_but_apart(members, closest=True).count() == 29


def test_bitmaps_may_differ_in_their_highest_bits(spark):
    bits = [5] * 16
    rows = [(1, name, name, 60, 3, [b ^ (-2**63 if i < name else 0) for i, b in enumerate(bits)]) for name in range(3)]
    members = spark.createDataFrame(
        rows, "key long, class long, component long, n_shingles long, members long, bitmap array<long>")
    got = {tuple(r)[:2] for r in jaccard._alike_but_apart(members).collect()}
    assert got == {(0, 1), (0, 2), (1, 2)}


def test_sets_meet_more_often_than_their_larger_partners_skip():
    small = np.arange(110, dtype=np.uint64) * np.uint64(2**64 // 110)
    # all that is new in the larger set comes first in the global order, where sets meet
    large = np.sort(np.concatenate((small, small[:27] + np.uint64(1))))
    keys, rows = jaccard.meeting_keys(np.concatenate((small, large)), np.array([0, 110, 247]))
    assert len(np.intersect1d(keys[rows == 0], keys[rows == 1])) > len(large) // 24


@pytest.mark.parametrize("split_rows", [1000, 1])
def test_copies_match_their_sql(docs, empty, split_rows):
    con = duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    frame = docs.select("doc_id", "text").toPandas().astype({"doc_id": "Int64"})
    con.register("documents", frame)
    want = con.execute(content_sort.COPY_GROUPS_SQL.replace("ORDER BY doc_id DESC", "ORDER BY doc_id DESC NULLS LAST")).fetchall()
    got = [tuple(r) for r in content_sort.copy_groups(docs, split_rows).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    kept = content_sort.drop_copies(docs, split_rows)
    assert kept.columns == docs.columns and kept.count() == sum(w[3] for w in want)
    assert content_sort.copy_groups(empty).count() == 0


def test_packing_holds_every_token_once(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted(([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t, *_ in _texts()), key=repr)
    pieces = packing.pack(docs, path, size=256).toPandas()
    made: dict = {}
    for r in pieces.sort_values(["doc_tokens", "start"]).itertuples():
        made.setdefault((r.doc_id if r.doc_id == r.doc_id else None, r.doc_tokens), []).append(np.frombuffer(r.ids, "<u4"))
        assert len(r.ids) == 4 * r.length
    assert sorted((np.concatenate(v).tolist() for v in made.values()), key=repr) == want
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert packing.pack(empty, path).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array([6, 5, 4, 3, 2])
    sequence, offset = packing.best_fit(lengths, 10)
    assert sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_conversations_read_back_exactly(spark):
    # made-up turns that imitate the template's own control strings
    texts = [r"\### Assistant: </turn> ok", "<turn user>\n", "\n</turn>\n", r"\\<turn", "tail\\", "", None, "é \n\n"]
    roles = ["user", "assistant", "sys\ntem>", "a\\n", None]
    rows = [(c, t, roles[(c + t) % 5], texts[(c * 3 + t) % 8], 1) for c in range(9) for t in range(c + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int").repartition(4)
    formatted = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert len(formatted) == 9
    for conv, row in formatted.items():
        own = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        assert chat.read_turns(row.formatted) == own
        loss = [chat.unescape(row.formatted[s.start: s.start + s.length]) for s in row.loss]
        assert loss == [t for r, t in own if r == "assistant"]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_sections_add_up_to_the_document(docs, empty):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = token_counts.load_ranks(ranks)
    got = sorted((r.n_tokens, len(r.sections), sum(s.length for s in r.sections)) for r in
                 token_counts.section_tokens(docs, ranks).collect()
                 if r.n_tokens == sum(s.n_tokens for s in r.sections))
    text = [t or "" for _, t, *_ in _texts()]
    assert got == sorted((len(encoding.encode_ordinary(t)), len(re.findall("[^\n]*\n|[^\n]+$", t)), len(t.encode())) for t in text)
    assert token_counts.section_tokens(empty, ranks).count() == 0


def test_items_without_an_id_are_reported_without_one(spark):
    ask = "Which number comes next in this row of numbers, and why do you think so?"  # a made-up question
    items = spark.createDataFrame([(None, ask), (2**60 + 1, ask.replace("row", "list"))], "item_id long, text string")
    docs = spark.createDataFrame([(1, ask, 0, ""), (2, ask.replace("row", "list"), 0, "")], DOCS)
    found = {(r.doc_id, r.item_id) for r in templates.leaks(docs, items, least_share=1.0).collect()}
    assert found == {(1, None), (2, 2**60 + 1)}


def test_leaks_are_found_with_other_numbers_and_names(spark, empty):
    # made-up questions
    ask = "On Monday the farmer {} sold {} apples for each {} that {} had picked before noon in the old orchard."
    items = spark.createDataFrame([(1, ask.format("Ann", 12, "hour", "Ann")), (2, "too short"), (3, None)],
                                  "item_id long, text string")
    filler = "some other words that nobody ever asks about in any test at all, really."
    texts = [ask.format("Ann", 12, "hour", "Ann"), ask.format("Bob", 30, "day", "Bob"), filler, None, ""]
    docs = spark.createDataFrame([(i, f"{filler} {t}" if t else t, 0, "") for i, t in enumerate(texts)], DOCS)
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in templates.leaks(docs, items).collect()) == [(0, 1, False), (1, 1, True)]
    assert sorted(r.doc_id for r in templates.drop_leaks(docs, items).collect()) == [2, 3, 4]
    assert templates.leaks(docs, items, part_chars=50).count() == 2
    assert templates.leaks(empty, items).count() == 0


def _leaks(spark, questions, texts):
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = sorted((r.doc_id, r.item_id, r.reworded) for r in templates.leaks(docs, items).collect())
    kept = {r.doc_id for r in templates.drop_leaks(docs, items).collect()}
    assert kept == set(range(len(texts))) - {f[0] for f in found}
    return found


def test_copies_with_different_values_do_not_hide_each_other(spark):
    # made-up questions
    ask = "On Monday the farmer {0} sold {1} apples for each {2} that {0} had picked before noon in the orchard of {0}."
    row = "Which number comes next in the row 3 5 8 13 21 34 55 89 144 233 377 610 987 and why?"
    ann, bob, eve = ask.format("Ann", 12, "hour"), ask.format("Bob", 30, "day"), ask.format("Eve", 7, "week")
    mixed = bob.replace("that Bob", "that Tom").replace("of Bob", "of Jim")
    longer = ann.replace("apples for", "apples and pears for")
    assert _leaks(spark, [ann, row], [f"{ann} {bob} {eve}", f"{bob} {eve}", f"So: {row}", mixed, longer, f"{mixed} {bob}"]) == [
        (0, 0, False), (1, 0, True), (2, 1, False), (4, 0, False), (5, 0, True)]


def test_names_that_open_sentences_are_slots(spark):
    # made-up questions
    ask = "{0} has 3 red apples. {1} eats 2 of them. {0} buys 4 more pears. {1} sells 5 old plums."
    assert _leaks(spark, [ask.format("Ann", "Bob")], [ask.format("Eve", "Tom"), ask.format("Ann", "Bob"),
                                                       "Eve has 3 red apples. Tom sleeps."]) == [(0, 0, True), (1, 0, False)]


def test_short_questions_are_found(spark):
    # made-up questions
    questions = ["Ann has 3 apples, Ann eats 1", "What is the capital of France?", "Who?", ""]
    texts = ["Now Bob has 7 apples, Bob eats 2 of them", "Now Bob has 7 apples, Tim eats 2 of them", "Paris is the capital of France.",
             "He asked: what is the capital of France? Nobody knew.", "Who? Me.", "42 Ann"]
    assert _leaks(spark, questions, texts) == [(0, 0, True), (3, 1, False), (4, 2, False)]


def test_toxicity_generalises_to_held_out_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    bad = ["vilegrub", "mudsnout", "rotwit"]  # made-up insults
    rows = []
    for i in range(1500):
        text, toxic = rng.choices(words, k=80), i % 8 == 0
        for at in rng.sample(range(80), 3 if toxic else 0):
            text[at] = rng.choice(bad)
        rows.append((i, " ".join(text), 0, "", int(toxic)))
    rows += [(1500, None, 0, "", 0), (1501, "", 0, "", 0)]
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    seen = docs.where("crc32(cast(cast(doc_id as string) as binary)) % 5 <> 0")
    model = toxicity.train(seen, seen.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, _, _, _, t in rows if held(i)]
    assert len(scores) == len(rows) and sum(right) >= 0.97 * len(right)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    nothing = toxicity.train(docs.limit(0), docs.limit(0).select("doc_id", "toxic"))
    assert {r.score < 0.5 for r in toxicity.score(docs, nothing).collect()} == {True}


def test_documents_with_ids_in_strides_spread_over_all_groups(spark):
    groups = 32
    for stride in (32, 1024, 10_946, 1 << 33):
        ids = np.arange(-2000, 2000, dtype=np.int64) * stride
        rows = spark.createDataFrame([(int(i), "same") for i in ids], "doc_id long, text string")
        got = np.array([r[0] for r in rows.select(exchange.home_column(groups)).collect()])
        assert np.array_equal(got, exchange.home(ids, groups))
        assert np.bincount(got, minlength=groups).max() < 2 * len(ids) / groups
    unnamed = spark.range(2000).selectExpr("cast(null as long) doc_id", "cast(id as string) text")
    counts = unnamed.groupBy(exchange.home_column(groups)).count().toPandas()["count"]
    assert len(counts) == groups and counts.max() < 2 * 2000 / groups


def test_new_words_reach_the_tokenizer_in_bounded_calls():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, calls = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, words, **options):
            calls.append(len(words))
            return whole.encode_batch_fast(words, **options)

    encoder.tokenizer = Counted()
    words = [f"w{i}x" for i in range(25_000)]
    ids, before = encoder.encode(pa.array([" ".join(words), "w7x"]))
    assert sum(calls) == len(words) and max(calls) <= 10_000
    assert ids[before[1]:].tolist() == whole.encode("w7x", add_special_tokens=False).ids
    assert ids[: before[1]].tolist() == [i for w in words for i in whole.encode(w, add_special_tokens=False).ids]
