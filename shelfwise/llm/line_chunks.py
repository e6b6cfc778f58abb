"""Remove passages that repeat across documents, by content-defined chunks of lines.

Texts are wrapped into short lines that begin at words with certain first letters.
A hash rolls over the hashes of neighbouring lines; a chunk begins where it is
smaller than at its neighbours.  Both rules see only nearby text, so a passage is
cut alike wherever it stands, whatever was inserted before it.

Every chunk that occurred before, in an earlier document or further up, is a repeat.
Neighbouring repeats form a run, whichever documents they come from.  Their bytes are
compared with those of the first occurrence, and the run grows on both sides, line by
line and then word by word, until the texts differ.  Runs of ``PASSAGE_CHARS``
characters or more go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, scratch, stored, with_once

PASSAGE_CHARS = 200
LEAST_BYTES = PASSAGE_CHARS // 4
REACH = 16
# First letters of the words that begin a line: about half of each alphabet.
_FIRST = r"a-hA-H0-2\xe0-\xea\x{3b1}-\x{3ba}\x{430}-\x{43d}\x{5d0}-\x{5da}\x{627}-\x{632}"
_LINE_START = rf"(?<=\s)(?=[{_FIRST}])"
# Text without blanks is wrapped after some of its characters: the first 32 of every 256, and a few letters and digits.
_SOME = "A-Da-d0-1" + "".join(rf"\x{{{b:x}00}}-\x{{{b:x}1f}}" for b in range(0x0E, 0x100) if not 0xD8 <= b < 0xE0)
_UNSPACED_START = rf"{_LINE_START}|(?<=\S{{20}}[{_SOME}])"
_WORD_END = r"(?<=\s)(?=\S)|(?<=[^\x{0}-\x{dff}])(?=\S)"
_BLANKS = " \t\r\n"
UNSPACED_BYTES = 600
_DOC = ["key", "print"]


def _with_lines(rows: DataFrame) -> DataFrame:
    """Add the lines of ``text``, which joined give the text again."""
    rows = with_once(rows, spaced=F.split("text", _LINE_START))
    unspaced = F.exists("spaced", lambda line: F.octet_length(line) > UNSPACED_BYTES)
    return with_once(rows, lines=F.when(unspaced, F.split("text", _UNSPACED_START)).otherwise(F.col("spaced"))).drop("spaced")


def _chunks(source: DataFrame) -> DataFrame:
    """``(key, print, start, stop, bytes, mark)``: the chunks of every text, from line ``start`` up to ``stop``."""
    rows = with_once(_with_lines(source), marks=F.transform("lines", lambda line: F.xxhash64(line)))
    rows = with_once(rows, rolled=F.zip_with("marks", F.slice("marks", F.lit(2), F.size("marks")), lambda a, b: F.xxhash64(a, b)))
    rolled = F.col("rolled")
    rows = with_once(rows, starts=F.filter(F.sequence(F.lit(0), F.size(rolled) - 1), lambda i: (i == 0) | (
        (F.get(rolled, i) < F.get(rolled, i - 1)) & (F.get(rolled, i) <= F.get(rolled, i + 1)))))

    def chunk(start: Column, i: Column) -> Column:
        stop = F.coalesce(F.get("starts", i + 1), F.size("lines"))
        size = F.aggregate(F.slice("lines", start + 1, stop - start), F.lit(0), lambda n, line: n + F.octet_length(line))
        return F.struct(start.alias("start"), stop.alias("stop"), size.alias("bytes"),
                        F.xxhash64(F.slice("marks", start + 1, stop - start)).alias("mark"))
    return rows.select(*_DOC, F.inline(F.transform("starts", chunk)))


def _with_runs(rows: DataFrame) -> DataFrame:
    """Number the runs of adjoining spans in each document as ``run``."""
    order = Window.partitionBy(*_DOC).orderBy("start")
    apart = F.coalesce((F.col("start") > F.lag("stop").over(order)).cast("int"), F.lit(0))
    return rows.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order)).drop("apart")


def _repeated_spans(source: DataFrame) -> DataFrame:
    """Lines ``start`` to ``stop`` of a document that also stand ``shift`` lines before, in another place."""
    with scratch(_chunks(source), "chunks") as chunks:
        marks = stored(chunks.groupBy("mark").agg(F.count("*").alias("n"), F.min("key").alias("first_key"))
                       .where("n > 1").drop("n"), "marks")
        repeats = stored(chunks.join(marks, "mark"), "repeats")
    firsts = stored(repeats.where("key = first_key").groupBy("mark").agg(F.min(F.struct("print", "start")).alias("first")), "firsts")
    at = F.struct("first_key", "first.print", "first.start")
    again = repeats.join(firsts, "mark").where(F.struct(*_DOC, "start") != at).select(
        *_DOC, "start", "stop", "bytes", F.col("first_key").alias("from_key"), F.col("first.print").alias("from_print"),
        (F.col("start") - F.col("first.start")).alias("shift")).repartition(*_DOC).dropDuplicates([*_DOC, "start"])
    order = Window.partitionBy(*_DOC).orderBy("start")
    place = F.struct("from_key", "from_print", "shift", "start")
    before = F.lag(F.struct("from_key", "from_print", "shift", "stop")).over(order)
    spans = _with_runs(again.withColumn("new", F.coalesce((place != before).cast("int"), F.lit(1)))) \
        .withColumn("span", F.sum("new").over(order)) \
        .groupBy(*_DOC, "run", "span").agg(
            *[F.min(c).alias(c) for c in ("from_key", "from_print", "shift", "start")], F.max("stop").alias("stop"),
            F.sum("bytes").alias("bytes"))
    total = F.sum("bytes").over(Window.partitionBy(*_DOC, "run"))
    return stored(spans.withColumn("total", total).where(F.col("total") >= LEAST_BYTES).drop("total", "bytes", "run", "span"), "spans")


def _bodies(source: DataFrame, spans: DataFrame) -> DataFrame:
    """The text of repeated spans and of their first occurrences, with some lines before and after.

    ``first`` says where the first occurrence lies, ``ours`` which of the two a row holds.
    """
    first = F.struct(F.col("from_key").alias("key"), F.col("from_print").alias("print"), (F.col("start") - F.col("shift")).alias("start"),
                     (F.col("stop") - F.col("shift")).alias("stop")).alias("first")
    theirs = spans.select(first).distinct().select("first.*", "first", F.lit(False).alias("ours"))
    asked = spans.select(*_DOC, "start", "stop", first, F.lit(True).alias("ours")).unionByName(theirs) \
        .groupBy(*_DOC).agg(F.collect_list(F.struct("start", "stop", "first", "ours")).alias("asked"))
    rows = _with_lines(source.dropDuplicates(_DOC).hint("merge").join(asked, _DOC)).select(*_DOC, "lines", F.inline("asked"))
    return stored(rows.select(
        *_DOC, "start", "stop", "first", "ours", F.array_join(F.slice("lines", F.col("start") + 1, F.col("stop") - F.col("start")), "").alias("body"),
        F.reverse(F.slice("lines", F.greatest(F.col("start") - REACH, F.lit(0)) + 1, F.least("start", F.lit(REACH)))).alias("before"),
        F.slice("lines", F.col("stop") + 1, F.lit(REACH)).alias("after")), "bodies")


def _same(ours: Column, theirs: Column, trim: bool = False) -> Column:
    """How many leading elements two arrays share."""
    def cut(text: Column) -> Column:
        return F.rtrim(text, F.lit(_BLANKS)) if trim else text
    at = F.array_position(F.zip_with(ours, theirs, lambda a, b: cut(a).eqNullSafe(cut(b))), F.lit(False)).cast("int")
    return F.when(at == 0, F.size(ours)).otherwise(at - 1)


def _with_shared_chars(rows: DataFrame, name: str, ours: str, theirs: str, backwards: bool) -> DataFrame:
    """Add the length of what two arrays of lines share from their start: whole lines, then words of the next."""
    def words(lines: str) -> Column:
        found = F.split(F.coalesce(F.get(lines, F.col("same")), F.lit("")), _WORD_END)
        return F.reverse(found) if backwards else found
    rows = with_once(rows, same=_same(F.col(ours), F.col(theirs)))
    rows = with_once(rows, a=words(ours), b=words(theirs))
    shared = F.concat(F.slice(ours, F.lit(1), F.col("same")), F.slice("a", F.lit(1), _same(F.col("a"), F.col("b"), True)))
    return rows.withColumn(name, F.length(F.array_join(shared, ""))).drop("same", "a", "b")


def _passages(source: DataFrame) -> DataFrame:
    """``(key, print, gone, removed)``: the passages to remove from each document that has any, and their lines."""
    bodies = _bodies(source, _repeated_spans(source))
    theirs = bodies.where("not ours").select("first", *[F.col(c).alias("from_" + c) for c in ("body", "before", "after")])
    pairs = bodies.where("ours").join(theirs, "first").where("body = from_body")
    # Within one document the two places may touch, so that growing would take the first as well.
    elsewhere = F.struct(*_DOC) != F.struct("first.key", "first.print")
    pairs = pairs.select(*_DOC, "start", "stop", F.length("body").alias("chars"),
                         *[F.when(elsewhere, F.col(c)).otherwise(F.array().cast("array<string>")).alias(c)
                           for c in ("before", "from_before", "after", "from_after")])
    pairs = _with_shared_chars(pairs, "up", "before", "from_before", True)
    grown = _with_shared_chars(pairs, "down", "after", "from_after", False).select(*_DOC, "start", "stop", "chars", "up", "down")
    runs = _with_runs(grown).groupBy(*_DOC, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.min_by("up", "start").alias("up"),
        F.max_by("down", "stop").alias("down"), F.sum("chars").alias("chars"))
    return runs.where(F.col("chars") + F.col("up") + F.col("down") >= PASSAGE_CHARS).groupBy(*_DOC).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "up", "down"))).alias("gone"),
        F.sum(F.col("stop") - F.col("start")).cast("int").alias("removed"))


def _rest() -> Column:
    """What lies between the passages in ``gone``, and before and after them."""
    gone, n = F.col("gone"), F.size("gone")

    def between(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(gone, i - 1)["stop"])
        skip = F.when(i == 0, 0).otherwise(F.get(gone, i - 1)["down"])
        stop = F.when(i == n, F.size("lines")).otherwise(F.get(gone, i)["start"])
        drop = F.when(i == n, 0).otherwise(F.get(gone, i)["up"])
        text = F.array_join(F.slice("lines", start + 1, stop - start), "")
        return F.substring(text, skip + 1, F.greatest(F.length(text) - skip - drop, F.lit(0)))

    return F.array_join(F.transform(F.sequence(F.lit(0), n), between), "")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", removed_as: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and how many lines went from each.

    The first occurrence, by key and place, always stays.  Documents without a
    repeat, null and empty texts, and rows with a null key pass unchanged; a document
    that consists of repeats keeps an empty text.  Rows that share a key keep their
    own texts; those that share key and text are treated alike.  A column named
    ``removed_as`` is replaced.
    """
    print_ = F.xxhash64(column(text))
    source = docs.select(column(key).alias("key"), print_.alias("print"), column(text).cast("string").alias("text")) \
        .where("key is not null and length(text) > 0")
    gone = stored(_passages(source).toDF("_key", "_print", "gone", "removed"), "passages")
    kept = [c for c in docs.columns if c != removed_as]
    row = docs.select(F.struct(*map(column, kept)).alias("row"), column(key).alias("key"), print_.alias("print"), column(text).alias("text"))
    joined = row.join(gone.hint("merge"), (F.col("key") == F.col("_key")) & (F.col("print") == F.col("_print")), "left")
    changed = F.col("gone").isNotNull()
    rows = _with_lines(joined.withColumn("text", F.when(changed, F.col("text"))))
    rows = with_once(rows, clean=F.when(changed, _rest()).otherwise(F.col("row")[text]))
    return rows.select(*[F.col("clean").alias(c) if c == text else F.col("row")[c].alias(c) for c in kept],
                       F.coalesce("removed", F.lit(0)).alias(removed_as))
