"""Operators on documents against brute force, on small made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import (contamination, context_mixing, language, line_chunks, mixing, quality, simhash,
                           toxicity)
from shelfwise.llm.components import components
from shelfwise.llm.words import Windows, hash_of, word_pieces

SCHEMA = "doc_id long, text string, lang string, source string, size int, key string"
ODD = [None, "", " \n\t ", "one", "One two", "é ü ß", "a\x0bb\x0cc", "x" * 5000, "<| |> \\ {} [INST]"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["tree", "house", "river", "stone", "cloud", "light", "under", "over", "and"])
                    + str(pick.randrange(60)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, copies with few changes and columns named like the operators' own."""
    texts = [*ODD, *(prose(i, 80) for i in range(12))]
    texts += [texts[-1], texts[-1].replace("tree", "trees", 1), texts[-2] + " end"]
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", i, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12]], SCHEMA)


def test_pieces_cover_every_window_once():
    text = prose(1, 400)
    whole = text.encode().split()
    for size in (1, 7, 100, 10_000):
        got = [Windows(w, 3).text(i) for w in word_pieces(text, 2, size) for i in range(len(w) - 2)]
        assert got == [b" ".join(whole[i:i + 3]) for i in range(len(whole) - 2)]
    assert list(word_pieces("a b  ", 2, 1)) == [[b"a", b"b"]]
    windows = Windows(whole, 3)
    assert [hash_of(windows.text(i)) for i in range(50)] == windows.hashes[:50].tolist()


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    rows = docs.collect()
    marks = [plain_fingerprint(r.text) for r in rows]
    root = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for (a, x), (b, y) in combinations(zip(rows, marks, strict=True), 2):
            if (x ^ y).bit_count() <= 3:
                root[a.doc_id] = root[b.doc_id] = min(root[a.doc_id], root[b.doc_id])
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fp % (1 << 64), r.component) for r in got} == \
        {(r.doc_id, m, root[r.doc_id]) for r, m in zip(rows, marks, strict=True)}


def test_links_survive_cells_of_any_size(spark):
    pick = random.Random(3)
    marks = {pick.getrandbits(63) for _ in range(40)}
    marks |= {m ^ 1 << pick.randrange(63) ^ 1 << pick.randrange(63) for m in marks for _ in range(8)}
    near = [(a, b) for a, b in combinations(sorted(marks), 2) if (a ^ b).bit_count() <= 3]
    table = spark.createDataFrame([(m,) for m in marks], "fp long")
    want = {tuple(r) for r in components(spark.createDataFrame(near, "a long, b long")).collect()}
    for cell in (3, 4096):
        assert {tuple(r) for r in components(simhash.links(table, cell_rows=cell)).collect()} == want


def test_contained_items_match_plain_search(spark):
    items = [(i, prose(100 + i, 14 + 9 * i)) for i in range(6)] + [(8, "too short"), (9, None)]
    long = prose(7, 30_000)
    texts = [long[:90_000] + " " + items[3][1].upper() + ", " + long[90_000:], items[0][1],
             "so: " + items[5][1].replace(" ", "\n"), long, None, "", " ".join(items[2][1].split()[:12])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, table).collect()}
    assert got == {(0, 3), (1, 0), (2, 5)}
    assert {r.doc_id for r in contamination.decontaminate(docs, table).collect()} == {3, 4, 5, 6}


def test_mix_meets_its_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int"))
                                    .alias("text"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 != 0, "b")
                                    .alias("source"))
    sizes = mixing.stored(mixing.document_sizes(docs), "sizes")
    got = mixing.take(sizes, mixing.plan_mix(sizes)).groupBy("target", "source_size").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r.source_size for r in got)
    assert abs(sum(r.target for r in got) - 1.5 * total) < 1
    assert all(abs(r.taken - r.target) <= 9 and r.target <= 2 * r.source_size and r.most <= 2 for r in got)
    taken = mixing.mixed_documents(docs)
    assert taken.columns == [*docs.columns, "copies"] and taken.where("copies < 1").count() == 0


def test_quality_measures_match_brute_force(docs):
    def plain(text: str | None) -> tuple:
        words = [w for w in (text or "").replace("\x0b", " ").replace("\x0c", " ").split() if w]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(inside))
    twice = docs.withColumn("text", F.concat_ws("\n", "text", F.lit("a|b #"), "text", F.substring("text", 20, 90)))
    for table in (docs, twice):
        texts = {r.doc_id: r.text for r in table.collect()}
        for r in quality.ledger(table).collect():
            got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert got == plain(texts[r.doc_id])


def test_ablation_counts_what_one_rule_costs(docs):
    rows = quality.ledger(docs)
    found = {r.rule: (r.failed, r.only_by_it) for r in quality.ablation(rows, "prose-1").collect()}
    bits = [r.failures for r in rows.collect()]
    for i, rule in enumerate(quality.RULES):
        assert found[rule] == (sum(b >> i & 1 for b in bits), sum(b == 1 << i for b in bits)) or not any(bits)


def test_repeated_passages_go_and_the_first_stays(spark):
    def lines(seed: int, n: int) -> list[str]:
        return [prose(seed * 100 + i, 9).capitalize() + "." for i in range(n)]
    shared = lines(1, 10)
    texts = ["\n".join([*lines(i, 6), *shared, *lines(i + 50, 6)]) for i in (2, 3, 4)]
    texts += ["\n".join(lines(9, 12)), " ".join([*lines(6, 5), "\n".join(shared), *lines(7, 5)]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_chunks.remove_repeats(docs).collect()}
    assert all(got[i].text == texts[i] and got[i].removed_lines == 0 for i in (0, 3, 5, 6))
    for i, own in ((1, 3), (2, 4)):
        assert got[i].text.split("\n") == [*lines(own, 6), *lines(own + 50, 6)]
        assert got[i].removed_lines >= 10
    assert got[4].removed_lines >= 9 and sum(line in got[4].text for line in shared) <= 1


def test_short_passages_inside_other_text_are_found_and_clean_texts_stay(spark):
    def text(seed: int, words: int) -> str:
        return ". ".join(prose(seed * 1000 + i, 9).capitalize() for i in range(words // 9))
    rows = []
    for i in range(60):
        passage = text(i, 54)
        rows += [(3 * i, f"{text(i + 100, 90)} {passage}. {text(i + 200, 60)}"),
                 (3 * i + 1, f"{text(i + 300, 40)}\n{passage}. {text(i + 400, 90)}"), (3 * i + 2, text(i + 500, 120))]
    got = {r.doc_id: r for r in line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[3 * i + 1].removed_lines > 0 for i in range(60)) >= 57
    assert all(got[k].text == t for k, t in rows if k % 3 != 1)


def test_an_earlier_changed_copy_hides_no_later_repeat(spark):
    rows = []
    for i in range(20):
        passage = prose(i, 60).split()
        changed = [*passage[:30], "other", *passage[31:]]
        rows += [(3 * i + j, f"{prose(100 * j + i + 1000, 40)}\n{' '.join(p)}\n{prose(100 * j + i + 2000, 40)}")
                 for j, p in enumerate((changed, passage, passage))]
    got = {r.doc_id: r.text for r in line_chunks.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows[2::3]:
        before, _, after = text.split("\n")
        assert got[k] == f"{before}\n{after}"


def test_long_lists_of_short_lines_go_whole(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = [(i, f"{prose(i, 30)}\n" + "\n".join(words) + f"\n{prose(i + 9, 30)}") for i in range(2)]
    got = {r.doc_id: r.text for r in line_chunks.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], 1: f"{prose(1, 30)}\n{prose(10, 30)}"}


def test_rows_that_share_an_id_keep_their_own_text(spark):
    passage = prose(1, 60)
    rows = [(1, f"{passage}\n{prose(2, 40)}", 7), (5, f"{passage}\n{prose(3, 60)}", 8), (5, prose(4, 120), 9), (5, prose(4, 120), 9),
            (None, passage, 10)]
    got = line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, removed_lines int")).collect()
    want = [rows[0][1], prose(3, 60), rows[2][1], rows[3][1], passage]
    assert sorted(r.text for r in got) == sorted(want)
    assert sum(r.removed_lines > 0 for r in got) == 1


def test_repeats_in_text_without_blanks_are_found(spark):
    pick = random.Random(8)

    def signs(n: int) -> str:
        return "".join(chr(pick.randrange(0x4E00, 0x9FA0)) for _ in range(n))
    passage = signs(600)
    rows = [(i, signs(300) + passage + signs(300)) for i in range(2)]
    got = {r.doc_id: r.text for r in line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], 1: rows[1][1].replace(passage, "")}


def test_languages_and_toxicity_on_held_out_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    unseen = F.col("doc_id") % 3 == 0
    profiles = language.learn_profiles(docs.where(~unseen))
    found = language.identify(docs.where(unseen), profiles)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    known = docs.join(labels, "doc_id").withColumn("key", F.col("doc_id"))
    scored = toxicity.score(known.where(unseen), *toxicity.train(known.where(~unseen)))
    right = ((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int")
    accuracy, toxic = scored.agg(F.avg(right), F.avg("toxic")).first()
    assert accuracy > 1 - toxic + 0.02


def test_odd_and_empty_tables_have_defined_results(docs):
    none = docs.where("false")
    assert language.identify(docs, {}).where("lang_pred <> 'und' or score <> 0").count() == 0
    profiles = language.learn_profiles(docs.withColumn("lang", F.lit("xx")))
    by_id = {r.doc_id: r.lang_pred for r in language.identify(docs, profiles).collect()}
    assert [by_id[i] for i in range(4)] == ["und", "und", "und", "xx"]
    weights = toxicity.train(none.select("key", "text", F.lit(1).alias("toxic")))
    assert toxicity.score(docs, *weights).where("score between 0 and 1").count() == docs.count()
    for result in (simhash.near_duplicates(none), mixing.mixed_documents(none), quality.ledger(none),
                   line_chunks.remove_repeats(none), context_mixing.score_texts(none, F.lit(True))):
        assert result.count() == 0


def test_language_model_counts_exactly_and_prefers_what_it_read(spark):
    train = [(i, prose(i % 4, 300)) for i in range(40)]
    docs = spark.createDataFrame([*train, (90, prose(2, 300)), (91, prose(2, 300)[::-1]), (92, None), (93, "tree1 zzz")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in context_mixing.score_texts(docs, F.col("doc_id") < 90).collect()}
    counts: dict = {}
    for _, text in train:
        for word in [*text.split(), "\n"]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    import math
    for i, text in ((90, prose(2, 300)), (92, ""), (93, "tree1 zzz")):
        words = [*text.split(), "\n"]
        base = sum(math.log10((counts.get(w, 0) + .5) / (total + .5 * (len(counts) + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
    assert got[90].score > got[91].score and got[90].bits_per_byte < 1.5
    assert got[90].score == pytest.approx(got[2].score)
