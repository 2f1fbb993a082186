"""Operators on documents against plain versions of the same rules, on small tables with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from cabcast.llm import bpe, decontaminate, hashing, near_copies, personal_data, quality, repeats, sharding
from cabcast.llm.shared import as_rows

SCHEMA = "doc_id long, text string, lang string, row string, kept boolean"


def _text(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(words))


LONG = _text(1, 300)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, nulls, and columns named like the operators' own."""
    near = LONG.replace(LONG.split()[150], "changed", 1)
    rows = [
        (1, LONG, "en", "a", True), (2, LONG, "en", None, None), (3, near, None, "b", False), (4, None, "fr", "c", True),
        (5, "", "xx", "d", True), (6, " \n\t", "en", "e", True), (7, _text(2, 80), "en", "f", True), (7, _text(2, 80), "en", "f", True),
        (None, _text(3, 90), "de", "g", True), (8, "one", "en", "h", True), (9, "the " * 200, "en", "i", True),
        (10, _text(4, 60) + " " + LONG[300:900] + " " + _text(5, 60), "en", "j", True),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _removed(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(bytes(b for b, x in zip(t, gone, strict=True) if not x))
    return out


@pytest.mark.parametrize("pool_bytes", [repeats.POOL_BYTES, 500])
def test_repeats_equal_a_search_of_all_windows(docs, pool_bytes):
    rows = docs.collect()
    expected = _removed([(r.text or "").encode() for r in rows], 200)
    found = repeats.without_repeats(docs, pool_bytes=pool_bytes).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in found) == sorted((r.doc_id or 0, k) for r, k in zip(rows, expected, strict=True))
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_long_runs_of_one_character_are_few_rows(spark):
    texts = [" " * 100_000, "ab" * 30_000 + _text(6, 90), "x" * 150, "y" * 199 + "z", _text(6, 90)]
    assert len(repeats._filed([t.encode() for t in texts[:2]], 200)[0]) < 500
    assert len(repeats._filed([b"x" * 150, b"y" * 150], 200)[0]) == 0
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    found = repeats.without_repeats(rows).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in found] == _removed([t.encode() for t in texts], 200)


def test_many_hashes_at_once_equal_the_library():
    data = np.random.default_rng(3).integers(0, 256, 5000, dtype=np.uint8).tobytes()
    sizes = np.arange(200) % 50
    starts = np.arange(200) * 20
    expected = [xxhash.xxh64_intdigest(data[a : a + n], 42) for a, n in zip(starts, sizes, strict=True)]
    assert hashing.xxh64(data, starts, sizes).tolist() == expected


def test_fingerprints_equal_a_count_bit_by_bit():
    texts = ["", " \n", "One", "a B c", "the cat\x0bsat on\tTHE Ä mat " * 9, "x" * 99 + " y z w v", ""]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    assert near_copies.simhashes([t.encode() for t in texts]).tolist() == [plain(t) for t in texts]


def test_near_copies_share_a_component(docs):
    groups = {(r.doc_id, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert {(1, 1), (2, 1), (4, 4), (5, 4), (6, 4), (7, 7), (8, 8), (None, None)} <= groups
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect())[7] == 1
    assert {1, 4, 7, None} <= {r.doc_id for r in kept.collect()} and not {2, 5, 6} & {r.doc_id for r in kept.collect()}
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_near_copies_are_removed_by_row(spark):
    one, two, three = (_text(i, 80) for i in (50, 51, 52))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, two), (None, three), (None, LONG), (None, LONG)]
    kept = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (2, two), (3, three), (None, LONG)])


def test_components_equal_a_comparison_of_all_fingerprints(spark):
    r = random.Random(4)
    seeds = [r.getrandbits(64) for _ in range(40)]
    prints = sorted({s ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for s in seeds for _ in range(15)})
    root = {p: p for p in prints}
    for _ in prints:
        new = {p: min(root[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
        if new == root:
            break
        root = new
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "p long")
    for part in (20_000, 5):
        links = near_copies.near_links(table, group_part=part)
        found = {x.node: x.root for x in near_copies.connected_components(links).collect()}
        groups = {frozenset(signed(p) for p in prints if root[p] == x) for x in root.values()}
        mine = Counter(found.get(signed(p), signed(p)) for p in prints)
        assert {frozenset(signed(p) for p in prints if found.get(signed(p), signed(p)) == x) for x in mine} == groups


def test_quality_measures_equal_plain_counts(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        return len(words), sum(map(len, words)), len(repeated)

    found = quality.quality_report(docs).collect()
    assert sorted((r.n_words, r.word_chars, r.n_repeat_words) for r in found) == sorted(plain(r.text) for r in docs.collect())
    assert {r.doc_id for r in found if r.base_failed} == {4, 5, 6, 8, 9}
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and 9 not in {r.doc_id for r in good.collect()}
    assert quality.quality_report(docs.limit(0)).count() == 0


def test_junk_is_far_from_its_language(spark):
    words = quality.COMMON_WORDS["en"]
    clean = [(i, " ".join(random.Random(i).choice([*words, "house", "river", "walking"]) for _ in range(300)) + ".", "en") for i in range(20)]
    junk = (99, " ".join(f"{w}###" for w in _text(9, 300).split()), "en")
    report = quality.quality_report(spark.createDataFrame([*clean, junk], "doc_id long, text string, lang string"))
    assert [r.doc_id for r in report.where("character_distance > 0.3").collect()] == [99]


def test_tokens_equal_an_encoding_of_the_whole_text(docs):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(rank_file, "rb") as f:
        ranks = f.read()
    codec = bpe.TreeCodec(ranks, leaf=5)
    whole: tiktoken.Encoding = codec._base
    r = random.Random(1)
    for _ in range(500):
        text = "".join(r.choice(["a", "the", " ", "\n", "'s", "1", "é", "日", "😀", "\x1f", "\x85", "!"]) for _ in range(r.randint(0, 50)))
        assert codec.encode(text).tolist() == whole.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
    rows = bpe.encode_documents(docs, rank_file).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((r.text or "").encode() for r in docs.collect())


def test_patterns_find_leftmost_matches_and_the_model_adds_others(spark):
    # The numbers and addresses are made up.
    text = "Mail a.b@x.example.org, 10.0.0.300 or 10.0.0.30; card 4111 1111 1111 1111, wrong 4111111111111112. +1 (202) 555-0143"
    model = personal_data.train(personal_data.parse_examples(personal_data.LABELLED))
    (spans,) = personal_data.find_spans([text], model)
    assert [(k, text[a:b]) for k, a, b, exact in spans if exact] == [
        ("email", "a.b@x.example.org"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"),
    ]
    assert ("card", "4111111111111112") in [(k, text[a:b]) for k, a, b, exact in spans if not exact]
    rows = spark.createDataFrame([(1, text, 7), (2, None, 7), (3, "clean", 7)], "doc_id long, text string, new int")
    clean = personal_data.redacted(rows, model).orderBy("doc_id").collect()
    assert "@" not in clean[0].text and clean[1].text is None and clean[2] == rows.collect()[2]


def test_mail_addresses_with_a_spelled_out_sign_are_found(spark):
    # The addresses are made up.
    addresses = ["info(at)example.net", "office[at]example.org", "max.muster (at) example (dot) de"]
    texts = [f"Please write to {a} before the end of the week." for a in addresses]
    model = personal_data.train(personal_data.parse_examples(personal_data.LABELLED))
    found = personal_data.find_spans([*texts, "We met (at) noon in the old town."], model)
    assert [[(k, t[a:b]) for k, a, b, _ in spans] for t, spans in zip(texts, found, strict=False)] == [[("email", a)] for a in addresses]
    assert found[-1] == []
    clean = personal_data.redacted(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert {r.text for r in clean} == {"Please write to [email] before the end of the week."}


def test_the_model_labels_held_out_examples():
    examples = personal_data.parse_examples(personal_data.LABELLED)
    right = total = 0
    for fold in range(4):
        model = personal_data.train([e for i, e in enumerate(examples) if i % 4 != fold])
        held = [e for i, e in enumerate(examples) if i % 4 == fold]
        for (_, spans), found in zip(held, personal_data.find_spans([t for t, _ in held], model), strict=True):
            right += {s[:3] for s in found} == set(spans)
            total += 1
    assert right >= 0.7 * total


def test_edited_benchmark_items_are_found(spark, docs):
    item = _text(20, 40)
    words = item.split()
    edited = " ".join([*words[:12], "other", *words[13:25], *words[26:]])
    more = spark.createDataFrame([(50, f"{LONG} {edited.upper()}! {LONG}", "en", None, None), (51, " ".join(words[:12]), "en", None, None)], SCHEMA)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, _text(21, 30))], "item_id int, text string")
    found = decontaminate.benchmark_copies(docs.unionAll(more), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(50, 1)]
    assert decontaminate.without_benchmark_copies(docs, benchmark).count() == docs.count()
    assert decontaminate.benchmark_copies(docs, benchmark.limit(0)).count() == 0


def test_a_text_that_starts_with_an_items_last_words_is_still_compared_whole():
    item = _text(40, 30).split()
    seeds = decontaminate._block([" ".join(item)], 5)
    text = seeds.numbered(" ".join([*item[-6:], *item]))
    found = decontaminate._candidates(seeds, text)
    scores = decontaminate.align([seeds.items[0]] * len(found), [text[a:b] for _, a, b in found])
    assert scores.max() == len(item)


def test_copies_without_five_equal_words_in_a_row_are_found(spark):
    words = _text(41, 40).split()
    changed = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(words))
    added = " ".join(w + " more" * (i % 3 == 2) for i, w in enumerate(words))
    rows = [(1, f"{LONG} {changed} {LONG}"), (2, f"{LONG} {added} {LONG}"), (3, LONG)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    found = decontaminate.benchmark_copies(spark.createDataFrame(rows, "doc_id int, text string"), benchmark).collect()
    assert {r.doc_id: round(r.score * len(words)) for r in found} == {1: 25, 2: 27}


def test_shards_are_even_and_stable(docs):
    shards = [f"s{i}" for i in range(20)]
    table, fewer = sharding.lookup_table(shards), sharding.lookup_table(shards[:-1])
    sizes = Counter(table.tolist()).values()
    assert max(sizes) - min(sizes) <= 1
    assert ((table != fewer) & (table != 19)).mean() < 0.05
    assert sharding.placed(docs, shards).count() == docs.count()
    assert as_rows(docs).count() == docs.count()
