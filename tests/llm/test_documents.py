"""Corpus operators against plain versions of themselves, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quayside.llm import fingerprints, quality
from quayside.llm.bpe import decoded, encoded, tokenizer_file
from quayside.llm.language import fit_languages, label_texts, predict_languages, train
from quayside.llm.licences import BASE_PHRASES, NOTICES, evaluate, licence_scan, scan, to_postfix
from quayside.llm.mixing import mixed, slots, words_taken
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, size string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, near and exact copies, a shared passage, and odd ones."""
    rng = random.Random(5)
    prose = [" ".join(rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(rng.randrange(60, 200)))
             for _ in range(25)]
    passage = " ".join(f"p{i}" for i in range(50))
    near = [prose[0] + f" end{i}" for i in range(40)]
    return [*prose, prose[3], prose[3], *near, *[f"{a}\n{passage}\t{a[::-1]}" for a in prose[5:9]],
            None, None, "", "  \n\t ", "one", "one", "Two  words", "two words", "é ñ 日本   x", "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = _words((text or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def _edited(rng, text, edits, name):
    """``text``, a list of words, with so many words replaced by new ones."""
    text = list(text)
    for i in rng.sample(range(len(text)), edits):
        text[i] = f"{name}x{i}"
    return text


def test_copies_edited_apart_are_linked_through_their_original(spark):
    rng = random.Random(3)
    original = [f"w{i}" for i in range(300)]
    # Made-up edits: each copy is 0.85 like the original, but mostly below 0.8 to other copies.
    rows = [(i, " ".join(original if i == 200 else _edited(rng, original, 6, f"c{i}"))) for i in range(400)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), length=4).collect()
    assert {r.component_id for r in got} == {0}


def test_pairs_are_found_among_many_texts_that_are_less_alike(spark):
    rng = random.Random(4)
    original = [f"w{i}" for i in range(300)]
    # Made-up edits: the first 250 are about 0.6 like each other, and each of the rest is a near copy of one of them.
    texts = [_edited(rng, original, 10, f"c{i}") for i in range(250)]
    texts += [_edited(rng, texts[i], 1, f"d{i}") for i in range(50)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), length=4).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 250 for i in range(300)}


@pytest.mark.parametrize("small_node", [40, 400])
def test_recall_in_a_large_group(spark, small_node):
    rng = random.Random(6)
    original = [f"w{i}" for i in range(200)]
    # Made-up edits: copies are 0.7 to 0.9 like each other, so only some pairs are linked.
    texts = [_edited(rng, original, rng.choice([2, 4, 6]), f"c{i}") for i in range(500)]
    texts += [_edited(rng, texts[i], 3, f"d{i}") for i in range(100)] + [None, []]
    sets = [{tuple(t[j:j + 4]) for j in range(len(t) - 3)} if t else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(600), 2):
        shared = len(sets[a] & sets[b])
        if group[a] != group[b] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 400
    rows = [(i, None if t is None else " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), length=4, small_node=small_node).collect()
    got = {r.doc_id: r.component_id for r in found}
    assert sum(got[i] == g for i, g in enumerate(group)) >= 0.98 * len(group)


def test_repeated_passages_match_a_count_of_all_windows(docs, texts):
    words = {i: _words(t) for i, t in enumerate(texts)}
    counts = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    cut = without_repeated_passages(docs)
    assert cut.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "n_words", "n_removed"]
    for row in cut.collect():
        own = words[row.doc_id]
        gone = {j for i in range(len(own) - 34) if counts[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert _words(row.text) == [w for i, w in enumerate(own) if i not in gone]
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_quality_measures_and_verdicts(docs, texts):
    names = list(quality.MEASURES)
    rows = quality.with_verdict(quality.with_measures(docs, names), measured=names).collect()
    plain = {r.doc_id: r.rejected_by is None for r in quality.with_verdict(docs).collect()}
    for row in rows:
        words = _words(texts[row.doc_id])
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.word_chars == sum(map(len, words))
        assert plain[row.doc_id] == (row.rejected_by is None)
        text = texts[row.doc_id] or ""
        lines = [line for line in text.split("\n") if _words(line)]
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text) and row.n_dup_lines == len(lines) - len(set(lines))
        letters, capitals = sum(c.isalpha() for c in text), sum(unicodedata.category(c) == "Lu" for c in text)
        rejected = (len(words) < 10 or 100 * len(repeated) > 20 * len(words) or 10 * row.n_symbols > len(words)
                    or 2 * row.n_dup_lines > text.count("\n") + 1 or 2 * capitals > letters or 2 * letters < row.word_chars)
        assert bool(row.rejected_by) == rejected
    named = quality.with_verdict(docs.withColumn("n_letters", F.lit(0))).where("rejected_by is null").count()
    assert named == sum(plain.values())
    assert quality.with_verdict(docs.limit(0)).count() == 0


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = spark.createDataFrame([("one a.\ntwo b.", "two b.\none a.", "two b.", "one a.")], "x string, y string, z string, w string")
    x, y, z, w = (fingerprints.fingerprint(F.col(c)) for c in "xyzw")
    got = rows.select(x == y, fingerprints.combined(x, z, -1) == w, fingerprints.combined(w, z) == x, x == z,
                      fingerprints.likeness(x, y), fingerprints.as_text(fingerprints.fingerprint(F.lit(None).cast("string")))).first()
    assert tuple(got)[:5] == (True, True, True, False, 1.0) and set(got[5]) == {"0"}


def test_long_texts_without_punctuation_stay_alike(spark):
    kept = [f"w{i}" for i in range(400)]
    rows = [(" ".join(kept + [f"a{i}" for i in range(200)]), " ".join(kept + [f"b{i}" for i in range(200)]))]
    x, y = (fingerprints.fingerprint(F.col(c)) for c in "xy")
    assert spark.createDataFrame(rows, "x string, y string").select(fingerprints.likeness(x, y)).first()[0] > 0.45


def test_mix_comes_near_its_targets_and_repeats_itself(docs, texts):
    got = {r.doc_id: r for r in words_taken(docs, block_words=16).collect()}
    again = {r.doc_id: r for r in words_taken(docs.repartition(5), block_words=16).collect()}
    assert got == again and len(got) == len(texts)
    taken, target = Counter(), {}
    for row in got.values():
        source = docs_source(row.doc_id)
        assert row.size == len(_words(texts[row.doc_id])) and row.taken <= 3 * row.size
        taken[source] += row.taken
        target[source] = (row.target, row.source_size)
    for source, (wanted, size) in target.items():
        assert wanted <= 3 * size and abs(taken[source] - wanted) <= 0.05 * wanted + 32
    # The rule of shares, by raising one level until all words are given out.
    sizes = {source: size for source, (_, size) in target.items()}
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    low, high = 0.0, 3.0 * sum(sizes.values())
    for _ in range(100):
        level = (low + high) / 2
        given = sum(min(level * weights[s], 3 * sizes[s]) for s in sizes)
        low, high = (level, high) if given < sum(sizes.values()) else (low, level)
    for source, (wanted, size) in target.items():
        assert wanted == pytest.approx(min(high * weights[source], 3 * size))
    pieces = mixed(docs, block_words=16)
    assert pieces.columns == docs.columns
    assert sum(len(_words(r.text)) for r in pieces.collect()) == sum(taken.values())
    clashing = docs.withColumns({"block": F.col("doc_id"), "words": F.lit("own"), "part": F.lit(1), "size": F.lit("own")})
    assert mixed(clashing, block_words=16).where("block <> doc_id or words <> 'own' or part <> 1 or size <> 'own'").count() == 0
    assert words_taken(docs.limit(0)).count() == 0


def test_slots_are_dealt_evenly_over_shards(spark):
    targets = spark.createDataFrame([(1, 160_000, 400_000.0), (2, 2_000_000, 1_200_000.0), (3, 0, 0.0)],
                                    "source_id int, source_size long, target double")
    rows = slots(targets, block_words=8).cache()
    assert rows.count() == rows.select("place").distinct().count() == 200_000 and rows.agg(F.max("place")).first()[0] == 199_999
    passes = [r["count"] for r in rows.where("source_id = 1").groupBy("block").count().collect()]
    assert len(passes) == 20_000 and set(passes) == {2, 3} and rows.where("source_id = 2").select("block").distinct().count() == 150_000
    for row in rows.groupBy("shard").agg(F.avg((F.col("source_id") == 1).cast("int")).alias("share")).collect():
        assert abs(row.share - 0.25) < 0.02


def docs_source(i):
    return None if i % 7 == 0 else f"s{i % 3}"


def test_tokens_equal_those_of_the_whole_text(docs, texts):
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = docs.union(docs.limit(1).withColumns({"doc_id": F.lit(999).cast("long"),
                                                "text": F.lit("x  <|endoftext|> it's\n\n 12  日本　 a" * 40)}))
    for row in decoded(encoded(odd, path), path).collect():
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    both = encoded(odd, path, decode=True)
    assert both.where("decoded <> coalesce(text, '')").count() == 0 and both.columns == [*odd.columns, "ids", "decoded"]


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    # Made-up languages with syllables of their own.
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "urt", "eng"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(30)), k)
            for i, k in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_languages(docs, fit_languages(docs, F.col("doc_id") % 5 != 0)).collect()
    held_out = [r for r in found if r.doc_id % 5 == 0 and r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.95 * len(held_out)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = predict_languages(docs, fit_languages(docs.limit(0), F.lit(True)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_padding_does_not_count():
    network = train([(b"aaaa bbb", "x"), (b"zzzz yyy", "y")] * 20, steps=30)
    alone = label_texts(network, [b"aaaa", b"", b"zzzz" * 50])
    assert abs(alone[0].sum() - 1) < 1e-4 and alone[1].sum() == 0 and abs(alone[2].sum() - 1) < 1e-4


def test_licence_expressions_and_phrases(spark):
    assert to_postfix("MIT OR Apache-2.0 AND GPL-3.0 WITH x") == ["mit", "apache-2.0", "gpl-3.0", "x", "with", "and", "or"]
    assert to_postfix("(MIT OR") == [] and to_postfix("") == []
    assert evaluate(to_postfix("GPL-3.0 OR MIT")) and not evaluate(to_postfix("GPL-3.0 AND MIT"))
    text = "Under the MIT License. CC BY-NC cc by nc\nSPDX-License-Identifier: MIT"
    assert scan(text, BASE_PHRASES, NOTICES)[:6] == (14, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit")
    words = "cc by nc under the mit license apache license version 2 x".split() * 3
    places = [i for i in range(len(words)) for phrase in BASE_PHRASES if words[i:i + len(phrase.split())] == phrase.split()]
    assert scan(" ".join(words), BASE_PHRASES, NOTICES)[:4] == (len(words), len(places), min(places), max(places))
    rows = spark.createDataFrame([(None,), ("",), ("undertheMIT license",)], "text string")
    assert [tuple(r.x)[:4] for r in rows.select(licence_scan(F.col("text")).alias("x")).collect()] == [
        (0, 0, None, None), (0, 0, None, None), (2, 0, None, None)]


def test_edited_texts_stay_alike(spark, tmp_path):
    from quayside.llm.queries import edited_document_likeness
    texts = [f"{i} first clause, second {i} part. Third {i} thing; more {i} text, and {i} last" for i in range(20)] + [None, "", "ab"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in edited_document_likeness(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert sum(got[i].near_edited > got[i].near_next for i in range(20)) >= 17


def test_pipeline_keeps_the_columns_between_stages(spark):
    from corpus_pipeline import STAGES
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    columns = docs.columns
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
    assert 0 < docs.count() < 200
