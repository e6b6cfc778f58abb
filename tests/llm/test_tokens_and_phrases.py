"""Token ids, token alignment and phrases against plain versions, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken

from shelfwise.llm import alignment, phrases, token_ids, word_blocks

SCHEMA = "doc_id long, text string, lang string, ids string, block int"
ODD = [None, "", " ", "   ", "a", " a", "a ", "a  b   c \n\n d\t e ", "it's 'S we'll x", "<|endoftext|> <s> </s> <0x0A>",
       "é ü ́ ß 日本語 テキスト", "x▁y z", "\x00 \x1c a\x85 b", "q" * 3000, "ab " * 500, "1234567 3.14,,, !!!\r\n\v\f end"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["The", "river", "stone", "lights", "under", "é", "and"]) + pick.choice(["", "", "ing", ".", ",", "\n"])
                    for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, prose, a null and a repeated key, and columns named like the operators' own."""
    texts = [*ODD, *(prose(i, 60 + 40 * i) for i in range(14))]
    rows = [(i, t, ["en", None, "fr"][i % 3], "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no key", "en", "x", 0), rows[20], rows[20]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_row(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


def test_words_and_numbers_survive():
    for text in filter(None, [*ODD, prose(1, 900)]):
        for size in (1, 50, 10_000):
            assert "".join(w for words in word_blocks.words_of(text, size) for w in words) == text
    numbers = np.array([0, 127, 128, 16383, 16384, 2**21, 2**28 - 1])
    assert word_blocks.unpacked(word_blocks.packed(numbers)).tolist() == numbers.tolist()
    assert word_blocks.unpacked(word_blocks.packed(numbers[:0])).tolist() == []


def test_ids_equal_plain_encoding_and_decode_back(docs, empty):
    ranks = token_ids.read_ranks(folder("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=token_ids.SPLIT, mergeable_ranks=token_ids._tokens(ranks), special_tokens={})
    got = token_ids.decode_ids(token_ids.encode_texts(docs, ranks), ranks).collect()
    want = []
    for row in docs.collect():
        ids = plain.encode_ordinary(row.text or "")
        want.append((row.doc_id, len(ids), bytearray(np.array(ids, "<u4").tobytes()), bytearray((row.text or "").encode())))
    assert by_row(got) == by_row(want)
    assert token_ids.encode_texts(empty, ranks).collect() == []


def test_unknown_ids_are_an_error(spark):
    ranks = token_ids.read_ranks(folder("byte_bpe_50k.tiktoken"))
    rows = spark.createDataFrame([(bytearray(b"\xff\xff\xff\x00"),)], "ids binary")
    with pytest.raises(Exception, match="vocabulary"):
        token_ids.decode_ids(rows, ranks).collect()


def merged(pair: alignment.Pair, text: str | None) -> tuple[list[int], list[int], list[tuple[int, int]], str]:
    """Ids, links and groups of one text, by walking along both token lists."""
    a = pair._a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pair._b.encode(text) if text else []
    if not text or not b"".join(pair.a_bytes[i] for i in a) == b"".join(pair.b_bytes[i] for i in b) == (" " + text).encode():
        return [], [], [], ""
    owners = [[i for i, t in enumerate(ids) for _ in table[t]] for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes))]
    links = list(dict.fromkeys(zip(*owners, strict=True)))
    groups = [([links[0][0]], [links[0][1]])]
    for i, j in links[1:]:
        if i != groups[-1][0][-1] and j != groups[-1][1][-1]:
            groups.append(([i], [j]))
        elif i != groups[-1][0][-1]:
            groups[-1][0].append(i)
        else:
            groups[-1][1].append(j)
    text = ";".join("|".join(",".join(str(ids[i]) for i in side) for side, ids in zip(group, (a, b), strict=True)) for group in groups)
    return a, b, [(a[i], b[j]) for i, j in links], text


def test_alignment_equals_plain_walk(docs, empty):
    pair = alignment.Pair.read(folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model"))
    walked = [(row.doc_id, *merged(pair, row.text)) for row in docs.collect()]
    n = Counter(link for *_, links, _ in walked for link in links)
    best = defaultdict(int)
    for (_, b), times in n.items():
        best[b] = max(best[b], times)
    want = [(key, len(a), len(b), len(groups.split(";")) if groups else 0, len(links), sum(n[x] == best[x[1]] for x in links),
             sum(n[x] for x in links), groups) for key, a, b, links, groups in walked]
    assert by_row(alignment.align_tokens(docs, pair).collect()) == by_row(want)
    assert sum(row[1] > 0 for row in want) > 20
    assert alignment.align_tokens(empty, pair).collect() == []


def plain_phrases(rows, top: int, least: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        found = [p for p in n if len(p) > 1 and n[p] >= least]
        inside = {p[i:i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * n[p] >= 80 * n[p[i:i + k]]}
        scored = []
        for p in set(found) - inside:
            score, k = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


def test_phrases_equal_plain_counts(docs, empty):
    want = plain_phrases([(r.lang, r.text) for r in docs.collect()], 25, 5)
    assert by_row(phrases.collocations(docs, top=25, least=5).collect()) == by_row(want)
    assert len(want) > 50
    assert phrases.collocations(empty).collect() == []


@pytest.mark.parametrize("block", [8, 100])
def test_phrases_across_blocks_and_routes_are_counted_once(monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", block // 2)
    texts = [prose(i, 300) for i in range(4)]
    batch = pa.record_batch([pa.array(["en"] * 4), pa.array(texts)], ["lang", "text"])
    borders = [(b"en\tand",), (b"en\tand", b"en\triver"), (b"en\tlights", b"en\tnone", b"en\ta"), (b"en\tzz",)]
    rows = pa.Table.from_batches(phrases._deal(iter([batch]), borders))
    got, want = Counter(), Counter()
    for route in set(rows["route"].to_pylist()):
        for row in phrases._count(rows.filter(pc.equal(rows["route"], route)), 6).to_pylist():
            got[row["phrase"]] += row["n"]
    for text in texts:
        for piece in re.split(r"[.,\n]", text.replace("T", "t")):
            words = piece.split()
            want[None] += len(words)
            want.update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    assert {p: n for p, n in got.items() if n >= 6} == {p: n for p, n in want.items() if n >= 6}


def test_quicksort_finds_every_frequent_part():
    pick = np.random.default_rng(4)
    places = pick.integers(1, 6, (4, 400))
    sizes = pick.integers(1, 4, 400)
    want = Counter()
    for i in range(400):
        for k in range(1, 5):
            want[tuple(places[:k, i])] += int(sizes[i])
    got = {tuple(places[:k, i]): n for i, k, n in phrases.equal_parts(places, sizes, 12)}
    assert got == {p: n for p, n in want.items() if n >= 12}
