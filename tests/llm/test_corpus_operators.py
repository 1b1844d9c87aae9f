"""Operators on documents against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from tokenizers import Tokenizer

from kpisentry.llm.decontamination import cut_benchmark_passages
from kpisentry.llm.grouping import in_groups
from kpisentry.llm.license_scan import find_licenses
from kpisentry.llm.near_dedup import bag_signatures, drop_near_duplicates, near_duplicate_classes
from kpisentry.llm.packing import pack_lengths, pack_sequences
from kpisentry.llm.sharding import shard_documents
from kpisentry.llm.substring_dedup import remove_repeated_passages
from kpisentry.llm.token_files import BLOCK_SCHEMA, block_tokens, compress, expansions, read_token_files, write_token_files
from kpisentry.llm.tokens import Encoder, pick
from kpisentry.llm.words import text_buffer
from kpisentry.session import work_dir

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdeéñ", k=RNG.randint(1, 6))) for _ in range(300)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


PASSAGE = prose(60)
ROWS = [
    (1, prose(50) + "\n" + PASSAGE + " " + prose(30)),
    (2, PASSAGE + "\t" + prose(40)),
    (3, prose(10) + " " + " ".join(PASSAGE.split()[5:40]) + "  " + prose(10) + " " + " ".join(PASSAGE.split()[30:])),
    (4, None),
    (5, ""),
    (6, " \n "),
    (7, "one"),
    (8, prose(20) * 3),
    (9, prose(30_000)),
    (10, PASSAGE),
    (11, PASSAGE),
]
EXTRA = [(None, PASSAGE), (2, PASSAGE), (2, PASSAGE)]


def expected_without_repeats(rows, n=20):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][at : at + n]), (i, at))
    out = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - n + 1):
            if first[tuple(own[at : at + n])] != (i, at):
                gone.update(range(at, at + n))
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


@pytest.mark.parametrize("group_bytes", [1 << 12, 8 << 20])
def test_repeated_passages_match_brute_force(documents, group_bytes):
    found = remove_repeated_passages(documents(ROWS), one_space=True, group_bytes=group_bytes).collect()
    assert {r.id: (r.n_words, r.n_removed, r.text) for r in found} == expected_without_repeats(ROWS)
    factors = {r.id: [(f.start, f.length, f.source_id) for f in r.factors] for r in found}
    assert factors[10] == [(0, 60, 1)] and factors[1] == []
    assert all(r.others.score == 1 for r in found)


def test_repeated_passages_with_repeated_and_missing_ids(documents):
    found = remove_repeated_passages(documents(ROWS + EXTRA)).collect()
    assert len(found) == len(ROWS) + len(EXTRA)
    # Rows without an id come last, so their passage has a source.
    assert [r.n_removed for r in found if r.id is None] == [60]
    assert {r.id: r.text for r in found}[9] == dict(ROWS)[9]


@pytest.mark.parametrize("group_bytes", [1 << 12, 8 << 20])
@pytest.mark.parametrize("identity", [None, 7])
def test_rows_of_one_id_are_spread_and_keep_one_passage(documents, identity, group_bytes):
    docs = documents([(identity, f"{PASSAGE} row{i} {prose(30)}") for i in range(60)] + [(identity, PASSAGE)] * 2)
    found = remove_repeated_passages(docs, group_bytes=group_bytes).collect()
    assert {r.id for r in found} == {identity}
    assert sorted(r.n_removed for r in found) == [0] + [60] * 61
    parts = in_groups(docs, "doc_id", "text", 8).groupBy("part").count().collect()
    assert len(parts) == 8 and max(r["count"] for r in parts) < 31


def test_repeated_passages_need_little_memory_for_a_large_group(documents, monkeypatch):
    """Workers share an executor's memory, so the words of a group must not all be held at once."""
    apply, text = GroupedData.applyInArrow, prose(20_000)

    def measured(self, judge, schema):
        def judged(group):
            tracemalloc.start()
            found = judge(group)
            peak = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            assert peak < 8 * group["text"].nbytes, peak / group["text"].nbytes
            return found

        return apply(self, judged, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", measured)
    found = remove_repeated_passages(documents([(i, text) for i in range(80)]), group_bytes=64 << 20).collect()
    assert sorted(r.n_removed for r in found) == [0] + [20_000] * 79


def test_benchmark_passages(spark, documents):
    items = [(1, PASSAGE), (2, "One"), (3, None), (4, "?!"), (None, " ".join(PASSAGE.split()[:12]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 64):
        found = {r.id: r for r in cut_benchmark_passages(documents(ROWS), benchmark, block_bytes=block_bytes).collect()}
        assert len(found) == len(ROWS)
        assert (found[10].n_hit, found[10]["items"], found[10].text) == (60, ["", "1"], "")
        assert (found[7].n_hit, found[7]["items"]) == (1, ["2"])
        assert found[9].text == dict(ROWS)[9] and found[9].n_hit == 0
        assert found[3].n_hit == 35 + 30
        assert [found[i].n_words for i in (4, 5, 6)] == [0, 0, 0]


def test_empty_tables(spark, documents, word_tokenizer, byte_tokenizer):
    none = documents([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeated_passages(none).count() == 0
    assert cut_benchmark_passages(none, benchmark).count() == 0
    assert cut_benchmark_passages(documents(ROWS), benchmark).filter("n_hit > 0").count() == 0
    assert near_duplicate_classes(none).count() == 0
    assert pack_sequences(none, word_tokenizer).count() == 0
    assert shard_documents(none).count() == 0
    assert find_licenses(none).count() == 0
    path = work_dir(spark, "no-tokens")
    write_token_files(none, path, byte_tokenizer)
    assert read_token_files(spark, path).count() == 0


def test_signatures_estimate_the_weighted_similarity():
    a, b = Counter(), Counter()
    for k in range(60):
        a[k], b[k + 20] = 1 + k % 7, 1 + k % 5
    exact = sum((a & b).values()) / sum((a | b).values())
    keys = np.array([*a, *b], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weights, owner = np.array([*a.values(), *b.values()]), np.repeat([0, 1], 60)
    both = bag_signatures(owner, keys, weights, 2, 20_000)
    assert abs((both[0] == both[1]).mean() - exact) < 0.015


def test_near_duplicates(documents):
    base = prose(200).split()
    edited = lambda at: " ".join(base[:at] + ["edited"] + base[at + 1 :])
    # 20 differs from 22 by two edits, each in five runs of words; 30 has the words of 20 in other case.
    rows = ROWS + [(20, " ".join(base)), (21, edited(50)), (22, edited(120)), (30, " ".join(base).upper().replace("É", "é").replace("Ñ", "ñ"))]
    found = {r.id: (r.class_id, r.kept) for r in near_duplicate_classes(documents(rows)).collect()}
    assert {i: c for i, (c, _) in found.items() if c != i} == {11: 10, 21: 20, 22: 20, 30: 20}
    assert {i for i, (_, kept) in found.items() if not kept} == {11, 21, 22, 30}
    left = drop_near_duplicates(documents(rows + EXTRA))
    assert left.columns == ["doc_id", "text", "score"]
    # The row without an id comes first in the class of the passage; the repeated rows of id 2 are in it too.
    ids = [r.doc_id for r in left.collect()]
    assert Counter(ids) == Counter([None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 20])


def test_crowded_buckets_lose_no_link(documents):
    # A chain: each text differs from the next by little, from the first by more than the threshold.
    words, rows = prose(100).split(), []
    for i in range(60):
        words = words[:i] + [f"new{i}"] + words[i + 1 :]
        rows.append((i, " ".join(words)))
    assert {r.class_id for r in near_duplicate_classes(documents(rows)).collect()} == {0}


def test_packing_is_a_round_trip(documents, word_tokenizer):
    rows = ROWS + EXTRA
    pieces = pack_sequences(documents(rows), word_tokenizer).collect()
    whole = Tokenizer.from_file(word_tokenizer)
    texts = Counter((i, tuple(whole.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows)
    long = next(ids for (i, ids) in texts if i == 9)
    joined = [t for p in sorted((p for p in pieces if p.id == 9), key=lambda p: p.piece) for t in p.token_ids]
    assert joined == list(long)
    assert Counter((p.id, tuple(p.token_ids)) for p in pieces if p.id != 9) == Counter({k: n for k, n in texts.items() if k[0] != 9})
    fills = {}
    for p in pieces:
        assert zlib.crc32(np.array(p.token_ids, "<u4").tobytes()) == p.ids_crc32
        fills.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in fills.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 4096
    assert len(fills) == -(-sum(p.length for p in pieces) // 4096)


def test_bins_are_filled_as_far_as_lengths_allow():
    bins, offsets = pack_lengths(np.array([6, 5, 5, 4, 3, 3, 2, 2]), 10)
    assert len(set(bins)) == 3
    assert pack_lengths(np.array([7, 7, 7]), 10)[0].tolist() in ([0, 1, 2], [2, 1, 0])


@pytest.mark.parametrize("kind", ["word_tokenizer", "byte_tokenizer"])
def test_pieces_encode_like_whole_texts(kind, request):
    path = request.getfixturevalue(kind)
    texts = [
        "It's  here,\n\n and 'tis (well) done!! ÉTÉ×2 ", "a\u00a0 b\u3000c \u2003d", "e\u0301 =\u0338 x", "12,345.67 a1b2",
        "<|endoftext|> 'S don't!'re \r\n\tx", "", "日本語 text、mixed", "!'s '!ve ''ll", prose(50),
        # Made-up texts with the strings of added tokens: between words, next to white space, in other case, over two texts.
        "one  <|endoftext|>\n\ntwo<|startoftext|>e\u0301", "<|endoftext|>", "<|endoftext|><|endoftext|>\u0301 !<|ENDOFTEXT|>", "<|endof", "text|>",
    ]
    whole = Tokenizer.from_file(path)
    ids, bounds = Encoder(path).encode(*text_buffer(pa.array(texts)), 2)
    got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert got == [whole.encode(t, add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("kind", ["word_tokenizer", "byte_tokenizer"])
def test_white_space_at_the_end_of_a_text(kind, request):
    """A text that ends in several line feeds is encoded alone, whatever text comes next."""
    path = request.getfixturevalue(kind)
    texts = ["one\n\n", "two  ", "", "three \n\n", "!"]
    ids, bounds = Encoder(path).encode(*text_buffer(pa.array(texts)), 2)
    own = Tokenizer.from_file(path)
    expected = [own.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected


def test_token_files_are_a_round_trip(spark, documents, byte_tokenizer):
    path = work_dir(spark, "tokens")
    write_token_files(documents(ROWS + EXTRA), path, byte_tokenizer, shard_bytes=1 << 12)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(byte_tokenizer)
    want = Counter((i, tuple(whole.encode(t or "").ids + [2])) for i, t in ROWS + EXTRA)
    assert Counter((r.id, tuple(r.token_ids)) for r in found) == want
    assert [r.id for r in found] == sorted((i for i, _ in ROWS + EXTRA), key=lambda i: -1 if i is None else i)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    block = spark.read.schema(BLOCK_SCHEMA).parquet(path).filter("array_contains(ids, 8)").first().asDict()
    one = block_tokens(block, block["ids"].index(8))
    assert one.tolist() == whole.encode(dict(ROWS)[8]).ids + [2]


def test_pair_compression_shrinks_and_restores():
    tokens = np.array([5, 6, 7, 5, 6, 9] * 200 + [4] * 99)
    bounds = np.array([0, 600, 1200, len(tokens)])
    body, cuts, rules, plain = compress(tokens, bounds)
    flat, starts, sizes = expansions(rules, plain)
    assert len(body) < len(tokens) / 2
    for i in range(3):
        own = body[cuts[i] : cuts[i + 1]]
        assert pick(flat, starts[own], sizes[own]).tolist() == tokens[bounds[i] : bounds[i + 1]].tolist()


def test_shards_are_even_and_keep_copies_together(documents):
    rows = [(i, prose(RNG.randint(1, 80))) for i in range(600)]
    rows += [(1000 + i, rows[i % 50][1]) for i in range(150)] + [(2000 + i, PASSAGE) for i in range(300)] + [(None, None), (4, "")]
    found = shard_documents(documents(rows), shards=8).collect()
    assert Counter(r.id for r in found) == Counter(i for i, _ in rows)
    sizes, slots, places = Counter(), {}, {}
    for r in found:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        places.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 200
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    # The passage fills more than two shards, so it has to be cut; hardly any other group is.
    assert sum(len(own) > 1 for own in places.values()) <= 8


def test_licenses(documents):
    notice = "Released under the MIT License."
    rows = [(1, f"{prose(33)}\n{notice} {prose(9)}"), (2, notice), (3, notice.upper()), (4, "Released under the MOON License"), (5, None), (6, ""), (7, "x")]
    rows += [(8, prose(5000) + " Licensed under the Apache License,\nVersion 2.0. " + notice)]
    found = {(r.id, r.license) for r in find_licenses(documents(rows)).collect()}
    assert found == {(1, "MIT"), (2, "MIT"), (3, "MIT"), (8, "MIT"), (8, "Apache-2.0")}


def test_licenses_of_one_family_are_told_apart(documents):
    gnu = "under the terms of the GNU {} License as published by the Free Software Foundation, {} of the License"
    long = "licensed under a Creative Commons {} 4.0 International License"
    notices = [
        ("licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
        ("licensed under the GNU General Public License, version 3", {"GPL-3.0"}),
        ("licensed under the GNU Lesser General Public License, version 3", {"LGPL-3.0"}),
        ("licensed under the GNU Affero General Public License, version 3", {"AGPL-3.0"}),
        (gnu.format("General Public", "either version 2"), {"GPL-2.0"}),
        (gnu.format("General Public", "either version 3"), {"GPL-3.0"}),
        (gnu.format("General Public", "either version 2 or version 3"), {"GPL-2.0", "GPL-3.0"}),
        (gnu.format("Lesser General Public", "either version 2.1"), {"LGPL-2.1"}),
        (long.format("Attribution"), {"CC-BY-4.0"}),
        (long.format("Attribution-NonCommercial"), {"CC-BY-NC-4.0"}),
        (long.format("Attribution-ShareAlike"), {"CC-BY-SA-4.0"}),
        ("Licensed under CC BY 4.0", {"CC-BY-4.0"}),
        ("Licensed under CC BY-NC 4.0", {"CC-BY-NC-4.0"}),
    ]
    rows = [(i, f"{prose(i)} {text}. {prose(9)}") for i, (text, _) in enumerate(notices)]
    found = {i: set() for i, _ in rows}
    for r in find_licenses(documents(rows)).collect():
        found[r.id].add(r.license)
    assert found == {i: want for i, (_, want) in enumerate(notices)}


def test_digest_of_what_is_left(spark, data_root):
    from kpisentry.llm.substring_dedup import repeated_passages_report

    tables = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    want = {i: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, (n, gone, t) in expected_without_repeats(rows).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages_report(spark, tables).collect()} == want


def test_texts_without_words_are_no_duplicates(documents):
    rows = [(None, None), (None, ""), (None, " "), (None, "..."), (4, "!"), (4, "!"), (5, PASSAGE), (5, PASSAGE), (6, PASSAGE)]
    kept = drop_near_duplicates(documents(rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([*rows[:6], (5, PASSAGE)])
