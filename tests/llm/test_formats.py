"""Exact round trips: conversations and archives."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import chat, warc
from shelfwise.session import shared_dir

# Made up: texts that imitate control strings and escapes.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>", "<||end|>", "a<", "|x", "<|||", None, "", "<|turn|>user<|says|>no", "é\n\n"]


def test_conversations_read_back(spark):
    rows = [(i % 3, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(TRICKY)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string") \
        .withColumn("parts", chat.text_part(F.col("text")))
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    for conv in range(3):
        own = [(role, text or "") for c, _, role, text in rows if c == conv]
        said = "".join(text for role, text in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(own), len(said), digest(said))


def test_parts_become_ordered_placeholders(spark):
    parts = ("array(named_struct('kind','text','text','see <|','ref',null,'size',null),"
             "named_struct('kind','image','text',null,'ref','a.png','size',1568L),"
             "named_struct('kind','text','text','|and','ref',null,'size',null),"
             "named_struct('kind','audio','text',null,'ref','b.wav','size',81L))")
    got = chat.format_conversations(spark.sql(f"select 1 conv_id, 0 turn, 'user' role, {parts} parts")).first()
    assert got.formatted == "<|turn|>user<|says|>see <||<|image:1|><|part|>|and<|audio:3|><|end|>"
    assert [tuple(a) for a in got.attachments[0]] == [(1, "image", "a.png", 2), (3, "audio", "b.wav", 3)]


PAGES = ["x" * 99, "x" * 99, "y" * 100, "y" * 100, None, "", "a\r\n\r\nWARC/1.1\r\nb" * 40, "é" * 70_000, "WARC/1.1" * 3]


@pytest.mark.parametrize("segment", [64, 1 << 20])
def test_archives_read_back(spark, segment):
    pages = spark.createDataFrame([*enumerate(PAGES), (2, PAGES[2])], "page_id long, html string")
    path = shared_dir(spark, "archives")
    warc.write_archives(warc.plan_revisits(pages).where("size < 9000 or octet_length(payload) > 0"), path,
                        segment if segment > 64 else 4096)
    rows = warc.read_archives(spark, path).collect()
    got = {r.page: r for r in rows}
    assert len(got) == len(PAGES) == len(rows) - 1
    for i, html in enumerate(PAGES):
        row, body = got[f"page:{i}"], (html or "").encode()
        assert row.digest == "sha256:" + hashlib.sha256(body).hexdigest() and row.size == len(body)
        assert (row.kind, row.payload) == (("revisit", None) if i == 3 else ("response", body))


def test_every_row_is_archived(spark):
    """Rows without an id, rows that share one, and pages longer than a segment, against a plain version."""
    long = "".join(f"<p>{i}</p>" for i in range(4000))
    rows = [(1, "a" * 120), (1, "b" * 120), (1, "b" * 120), (None, "a" * 120), (None, "c" * 120), (None, "c" * 120), (None, None),
            (5, long), (3, long), (None, long), (7, "short"), (8, "short")]
    pages = spark.createDataFrame([(i, h, "x") for i, h in rows], "page_id long, html string, digest string")
    want = []
    for i, html in rows:
        body = (html or "").encode()
        same = [k for k, h in rows if k is not None and h == html]
        first = min(same) if same and len(body) >= 100 and min(same) != i else None
        want.append((i, len(body), hashlib.sha256(body).hexdigest(), "response" if first is None else "revisit", first))
    got = warc.archive_and_read(pages)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    path = shared_dir(spark, "archives")
    warc.write_archives(warc.plan_revisits(pages), path)
    assert warc.read_segments(spark, path).where("kind = 'continuation'").count() > 1


@pytest.mark.parametrize("lost", [0, 1, 2])
def test_lost_segments_raise(spark, lost):
    body = b"z" * 9000
    parts = list(warc.records("7", hashlib.sha256(body).hexdigest(), len(body), None, body, 4096))
    assert len(parts) == 3
    path = shared_dir(spark, "archives")
    spark.createDataFrame([(p.decode(),) for i, p in enumerate(parts) if i != lost], "record string").write.text(path)
    with pytest.raises(Exception, match="segments of .* are missing"):
        warc.read_archives(spark, path).collect()


def test_chunks_and_broken_frames():
    for page in PAGES:
        body = (page or "").encode()
        assert warc.unchunked(warc.chunked(body)) == body and warc.VERSION not in warc.chunked(body)
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
