"""Text operators against brute-force versions and exact round trips, over small rows made up here."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from armature.llm import components, jaccard_join
from armature.llm.chat_format import formatted_conversations, parsed_turns, turn_spans, turn_template
from armature.llm.decontamination import contained_items
from armature.llm.fingerprints import fingerprint, likeness
from armature.llm.licenses import NOTICES, license_matches
from armature.llm.packing import Limits, packed_sequences
from armature.llm.quality import FactorisationMachine, fit_quality, with_quality
from armature.llm.queries import tokenizer_file
from armature.llm.sharding import balanced_shards
from armature.llm.tables import stored
from armature.llm.token_counts import with_token_counts
from armature.llm.toxicity import _segment_law, fit_toxicity, maximal_segments, with_toxicity
from armature.llm.words import pieces, shingle_sets
from pyspark.sql import functions as F

# Made-up texts: odd ones first, then a group of edited copies and unrelated ones.
ODD = [None, "", "  \n", "a", "A b", "<|endoftext|> x <|endoftext|>", "z" * 4000, "it's 12³\t\x1c é日本 🎉", "a b c d e f"]


def texts(n: int = 120, seed: int = 5) -> list[str | None]:
    r = random.Random(seed)
    base = [f"w{r.randrange(500)}" for _ in range(70)]
    out = list(ODD)
    for i in range(n):
        words = list(base) if i % 3 else [f"u{r.randrange(5000)}" for _ in range(r.randrange(1, 90))]
        for _ in range(r.randrange(5)):
            words[r.randrange(len(words))] = f"e{r.randrange(99)}"
        out.append(" ".join(words))
    return out + out[-3:]


def docs(spark, rows: list[str | None]):
    """Documents with columns that clash with the operators' results."""
    made = [(i, t, "en", -1.0) for i, t in enumerate(rows)]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, score double")


def shingles(text: str | None, size: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts()]


def test_token_counts_equal_the_tokenizer(spark, ids):
    got = {r.doc_id: r for r in with_token_counts(docs(spark, texts()), tokenizer_file(), limit=100).collect()}
    for i, text in enumerate(texts()):
        assert (got[i].n_tokens, got[i].n_bytes) == (len(ids[i]), len((text or "").encode()))
        assert got[i].over_limit == (len(ids[i]) > 100)


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=40)])
def test_packing_places_every_id_once_within_all_limits(spark, ids, limits):
    got = packed_sequences(docs(spark, texts()), tokenizer_file(), limits).toPandas()
    for i, part in got.sort_values("start").groupby("doc_id"):
        whole = np.array([*ids[i], 1], "<u4")
        assert list(part.start) == [0, *part.length.cumsum()[:-1]] and part.length.sum() == len(whole)
        for row in part.itertuples():
            assert row.ids_crc32 == zlib.crc32(whole[row.start: row.start + row.length].tobytes())
    assert set(got.doc_id) == set(range(len(ids)))
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert list(part.offset) == [0, *part.length.cumsum()[:-1]]
        assert part.length.sum() <= limits.tokens and len(part) <= limits.segments and part.loss_tokens.sum() <= limits.loss_tokens


def test_prompts_bear_no_loss(spark):
    rows = spark.createDataFrame([(1, "what is it", "a cat"), (2, None, "b")], "doc_id long, prompt string, text string")
    got = packed_sequences(rows, tokenizer_file(), prompt="prompt").groupBy("doc_id").agg(F.sum("loss_tokens").alias("n")).collect()
    count = lambda t: len(Tokenizer.from_file(tokenizer_file()).encode(t).ids) + 1
    assert {r.doc_id: r.n for r in got} == {1: count("a cat"), 2: count("b")}


def test_very_long_pieces_are_packed_with_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = [" " * 1_000_000, "\n" * 1_000_000 + "end", "a" * 1_000_000, " " * 1_500 + "<|endoftext|>" + "\t" * 1_200 + "é x"]
    got = packed_sequences(docs(spark, rows), tokenizer_file()).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(rows):
        own, mine = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"), got[got.doc_id == i]
        assert list(mine.start) == [0, *mine.length.cumsum()[:-1]] and mine.length.sum() == len(own)
        assert [zlib.crc32(own[a: a + n].tobytes()) for a, n in zip(mine.start, mine.length)] == list(mine.ids_crc32)


@pytest.mark.parametrize(("cell", "paired"), [(1000, 32), (7, 2)])
def test_linked_documents_equal_brute_force(spark, monkeypatch, cell, paired):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    monkeypatch.setattr(jaccard_join, "PAIRED", paired)
    sets = [shingles(t, 4) for t in texts()]
    root = list(range(len(sets)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = jaccard_join.linked_documents(docs(spark, texts()), size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_copies_of_a_text_add_no_candidates(spark, monkeypatch):
    """Unlike texts share no shingle, however often each is repeated, so nothing is stored to compare."""
    rows = {}

    def counted(df, purpose):
        out = stored(df, purpose)
        rows[purpose] = out.count()
        return out

    monkeypatch.setattr(jaccard_join, "stored", counted)
    unlike = [" ".join(f"t{i}w{k}" for k in range(40)) for i in range(6)]
    got = jaccard_join.linked_documents(docs(spark, unlike * 5)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 6 for i in range(30)}
    assert rows["shared-shingles"] == 0


def test_steps_of_components_read_stored_links(spark, monkeypatch):
    """No step repeats the plan of the one before, so plans stay small on the driver."""
    reads = []

    def measured(df, purpose):
        reads.append(df._jdf.queryExecution().analyzed().collectLeaves().size())
        return stored(df, purpose)

    monkeypatch.setattr(components, "stored", measured)
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    assert {r.node: r.component_id for r in components.component_ids(chain).collect()} == dict.fromkeys(range(1, 21), 0)
    assert max(reads) <= 20


def test_contained_items_equal_brute_force(spark):
    r = random.Random(2)
    rows = texts()
    items = [None, "", "a b", *(" ".join((t or "").split()[5:40]) for t in rows[10:40])]
    long = [" ".join(f"q{r.randrange(9999)}" for _ in range(3000)) + " " + items[8], *rows]
    got = contained_items(docs(spark, long), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    wanted = {}
    for i, t in enumerate(long):
        for k, item in enumerate(items):
            held, own = shingles(t, 5) & shingles(item, 5), shingles(item, 5)
            if own and len(held) >= 0.8 * len(own):
                wanted[i, k] = len(held) / len(own)
    assert {(x.doc_id, x.item_id): x.containment for x in got} == wanted and (0, 8) in wanted


def test_licenses_are_found_whole_and_edited(spark):
    words = NOTICES[1][1].split()
    edited = " ".join(["lead"] * 300 + words[:30] + ["put", "in"] + words[30:] + ["tail"] * 50)
    rows = [*ODD, NOTICES[0][1], edited, " ".join(words[:20])]
    assert {(r.doc_id, r.license) for r in license_matches(docs(spark, rows)).collect()} == {(9, "MIT"), (10, "MIT")}


def test_fingerprints_estimate_jaccard(spark):
    rows = texts()
    pairs = docs(spark, rows).select("doc_id", fingerprint(F.col("text")).alias("f"))
    pairs = pairs.crossJoin(pairs.toDF("other", "g")).select("doc_id", "other", likeness(F.col("f"), F.col("g")).alias("near"), "f", "g")
    sets, errors = [shingles(t, 5) for t in rows], []
    for r in pairs.collect():
        a, b = sets[r.doc_id], sets[r.other]
        if a == b:
            assert r.f == r.g and r.near == 1
        else:
            errors.append(r.near - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rows = texts(600)
    got = balanced_shards(docs(spark, rows), {"length": F.length("text"), "none": F.lit(None)}, shards=4).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sums) == 4
    # Copies can't be parted, so shards differ by the largest group of them at most.
    assert sums.max() - sums.min() <= got.groupby("text_crc32")["size"].sum().max()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))
    assert (got.assign(text=[rows[i] or "" for i in got.doc_id]).groupby("text").shard.nunique() == 1).all()


def test_maximal_segments_equal_their_definition():
    r = random.Random(4)
    for _ in range(60):
        scores = [x + (x > 0) * r.random() / 100 for x in r.choices([-1.0, -1.0, 1.5, 0.5, 2.5], k=r.randrange(1, 14))]

        def best(low: int, high: int) -> list:
            spans = [(sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            top = max(spans, default=(0,))
            return [] if top[0] <= 0 else [*best(low, top[2]), (top[2], top[3], top[0]), *best(top[3], high)]

        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        got = maximal_segments(at, np.array([scores[i] for i in at]), 1.0)
        wanted = best(0, len(scores))
        assert [x[:2] for x in sorted(got)] == [x[:2] for x in wanted] and [x[2] for x in sorted(got)] == pytest.approx([x[2] for x in wanted])


def test_classifiers_learn_and_score_held_out_texts(spark):
    r = random.Random(9)
    # Made-up labels: toxic texts hold an invented slur, poor ones repeat a word.
    rows, labels = [], []
    for i in range(900):
        words = [f"v{r.randrange(300)}" for _ in range(r.randrange(20, 60))]
        toxic, good = i % 5 == 0, i % 4 != 0
        if not good:
            words = [words[0]] * len(words)
        if toxic:
            words[r.randrange(len(words))] = "grumblefoo"
        rows.append(" ".join(words))
        labels.append((i, int(good), int(toxic)))
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train, given = table.where("doc_id < 600"), docs(spark, rows + ODD)
    toxic = {x.doc_id: x for x in with_toxicity(given, fit_toxicity(given, train)).collect()}
    good = {x.doc_id: x for x in with_quality(given, fit_quality(given, train)).collect()}
    assert len(toxic) == len(good) == len(rows) + len(ODD)
    assert np.mean([toxic[i].predicted == t for i, _, t in labels[600:]]) > 0.98
    assert np.mean([good[i].predicted == q for i, q, _ in labels[600:]]) > 0.95
    none = table.limit(0)
    assert with_toxicity(given, fit_toxicity(given, none)).where("predicted = 1").count() == 0
    assert with_quality(given, fit_quality(given, none)).where("predicted = 0").count() == 0


def test_conversations_round_trip_with_their_spans(spark):
    # Made-up turns that say the template's own control strings.
    odd = ["### x: ", r"\### Assistant: </turn> ok", "</turn>\n", "\\", "", None, "tail\\"]
    turns = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9) for t, role in zip(range(40), ["user", "assistant", "a:\n</turn>\n"] * 14)]
    got = formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    for r in got:
        own = [(role, text or "") for c, _, role, text in turns if c == r.conv_id]
        assert parsed_turns(r.formatted) == own and not r.rewrites_history
        assert [r.formatted[s.start: s.end] for s in r.spans] == [turn_template([m]) for m in own]


def test_templates_that_rewrite_history_are_detected():
    last_only = lambda messages: "".join(role + (text if i == len(messages) - 1 else "...") for i, (role, text) in enumerate(messages))
    assert turn_spans(last_only, [("a", "x"), ("b", "y")])[1] is None
    counted = lambda messages: "<s>" + "".join(f"[{i}]{text};" for i, (_, text) in enumerate(messages))
    whole, spans = turn_spans(counted, [("u", str(i)) for i in range(80)])
    assert [whole[c:d] for _, _, c, d in spans] == [str(i) for i in range(80)]


def test_empty_tables_give_no_rows(spark):
    none = docs(spark, texts()).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        with_token_counts(none, tokenizer_file()), packed_sequences(none, tokenizer_file()), jaccard_join.linked_documents(none),
        contained_items(none, items), license_matches(none), balanced_shards(none, {"length": F.length("text")}),
    ):
        assert result.count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline

    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    kept = spark.read.parquet(f"{tables}/documents.parquet").withColumn("score", F.lit(3))
    columns = kept.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables)
        assert kept.columns == columns
    assert kept.count() > 100


def test_pipeline_judges_rows_that_share_an_id_one_by_one(spark, tmp_path):
    import corpus_pipeline

    r = random.Random(3)
    one, two, three = (" ".join(f"k{r.randrange(9999)}" for _ in range(60)) for _ in range(3))
    # Made-up rows: two texts under one id, a near copy under another, a repeated row, and two rows without an id.
    rows = [(1, one), (1, two), (1, two), (2, one + " end"), (None, three), (None, two + " end"), (3, None)]
    given = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    kept = corpus_pipeline.drop_near_duplicates(spark, given, str(tmp_path)).collect()
    groups = {one: "one", one + " end": "one", two: "two", two + " end": "two", three: "three", None: "none"}
    assert sorted(groups[x.text] for x in kept) == ["none", "one", "three", "two"]
    spark.createDataFrame([(7, three[:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_leaks(spark, given, str(tmp_path))
    assert clean.columns == given.columns and clean.count() == len(rows) - 1
    assert clean.where(F.col("text") == three).count() == 0


@pytest.mark.parametrize("size", [2, 4, 5])
def test_shingles_of_batches_with_fewer_words_than_a_shingle(size):
    # Made-up texts; the last table cuts into pieces around its short text.
    long = "x" * (5 << 20)
    for rows in (["one"], ["one two"], ["one two three"], [None], [long, "one two", long]):
        batch = pa.RecordBatch.from_pydict({"text": pa.array(rows, pa.string())})
        got = [len(s) for piece in pieces([batch], "text") for s in shingle_sets(piece["text"], size)]
        assert got == [len(shingles(t, size)) for t in rows]


def test_items_that_share_a_key_or_have_none_are_searched_apart(spark):
    # Made-up items: a short and a long one under key 0, two that share 13 shingles under key 1, one without a key.
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    items = [(0, run("a", 19)), (0, run("b", 59)), (1, run("c", 17) + " " + run("d", 17)), (1, run("c", 17) + " " + run("e", 18)), (None, run("f", 12))]
    given = docs(spark, [run("a", 19), run("c", 17), run("f", 12)])
    got = contained_items(given, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_shingles, r.containment) for r in got} == {(0, 0, 15, 1.0), (2, None, 8, 1.0)}


def test_licenses_are_told_apart_whatever_their_punctuation(spark):
    gnu = {name: notice for name, notice in NOTICES if name.endswith("-or-later")}
    whole = dict(NOTICES)
    expected = [
        ("(Released under the MIT License)", {"MIT"}), ("see: licensed under CC BY-NC 4.0", {"CC-BY-NC-4.0"}),
        ("Licensed under the Apache License, Version 2.0", {"Apache-2.0"}),
        *((notice, {name}) for name, notice in gnu.items()),
        ("# " + gnu["AGPL-3.0-or-later"].replace(" the ", "\n# the "), {"AGPL-3.0-or-later"}),
        (gnu["LGPL-3.0-or-later"] + " " + gnu["GPL-3.0-or-later"], {"LGPL-3.0-or-later", "GPL-3.0-or-later"}),
        (whole["BSD-2-Clause"], {"BSD-2-Clause"}), (whole["BSD-3-Clause"], {"BSD-3-Clause"}),
        *((notice, {name}) for name, notice in NOTICES if name.startswith(("CC", "GPL", "LGPL", "AGPL"))),
    ]
    got = license_matches(docs(spark, [text for text, _ in expected])).collect()
    assert [{r.license for r in got if r.doc_id == i} for i in range(len(expected))] == [names for _, names in expected]


def test_one_license_repeated_many_times_in_one_text(spark):
    rows = ["Released under the MIT License.\n" * 20_000, "x " * 5_000 + NOTICES[1][1]]
    got = {(r.doc_id, r.license): r.first_word for r in license_matches(docs(spark, rows)).collect()}
    assert set(got) == {(0, "MIT"), (1, "MIT")} and got[0, "MIT"] == 0 and 4_000 < got[1, "MIT"] <= 5_000


def test_plain_documents_stay_clean_with_few_labels(spark):
    # Made-up documents: every fourth holds an invented slur.
    rows = [f"plain{i} text{i % 7} with words" + " zorgle zorgle" * (i % 4 == 0) for i in range(40)]
    given = docs(spark, rows)
    chosen = [[], [0], [1], [0, 1], [0, 4], [1, 2], [0, 1, 2, 3], [0, 4, 8, 1], list(range(0, 32, 4)), list(range(8)), [0, 4, 8, 12, 1, 2, 3, 5]]
    for few in chosen:
        labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in few], "doc_id long, toxic int")
        toxic = [r.doc_id for r in with_toxicity(given, fit_toxicity(given, labels)).where("predicted = 1").collect()]
        assert all(i % 4 == 0 for i in toxic), few


def test_segment_law_is_recovered_from_clean_documents():
    r = np.random.default_rng(2)
    words = r.integers(20, 2_000, 20_000)
    # Best of a number of segments with exponential scores of mean 2.5, one in 500 words.
    n = r.poisson(words / 500)
    score = np.array([r.exponential(2.5, k).max(initial=0.0) for k in n])
    decay, rate = _segment_law(score, words)
    assert decay == pytest.approx(0.4, rel=0.05) and rate == pytest.approx(1 / 500, rel=0.05)


def test_metadata_informs_the_quality_score(spark):
    # Made-up documents of random words; only where they come from tells good ones.
    r = random.Random(8)
    rows = [(i, " ".join(f"n{r.randrange(400)}" for _ in range(30)), "a long source name " + "xy"[i % 2] + " end of it") for i in range(600)]
    given = spark.createDataFrame(rows + [(600, None, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    got = {x.doc_id: x.predicted for x in with_quality(given, fit_quality(given, labels, metadata=["score"])).collect()}
    assert np.mean([got[i] == i % 2 for i in range(400, 600)]) > 0.95 and len(got) == 601
    assert fit_quality(given, labels, sample_features=10) is None


def test_pair_sums_equal_explicit_pairs():
    r = np.random.default_rng(3)
    machine = FactorisationMachine(0.3, r.normal(size=50), r.normal(size=(50, 4)))
    slots, values, at = r.integers(0, 50, 24), r.normal(size=24), np.array([0, 9, 10, 24])
    for k, margin in enumerate(machine.margins(slots, values, at)[0]):
        own = range(at[k], at[k + 1])
        pairs = sum(machine.vectors[slots[i]] @ machine.vectors[slots[j]] * values[i] * values[j] for i in own for j in own if i < j)
        assert margin == pytest.approx(0.3 + sum(machine.weights[slots[i]] * values[i] for i in own) + pairs)


def test_toxic_words_are_learnt_where_toxic_labels_are_rare(spark):
    # Made-up documents: an invented slur stands in 40 of 100 toxic and in 60 of 3,900 clean ones.
    rows = [f"plain{i} text{i % 50} " + "zorgle" * (i < 40 or 100 <= i < 160) for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(4000)], "doc_id long, toxic int")
    model = fit_toxicity(docs(spark, rows), labels)
    found = with_toxicity(docs(spark, ["some zorgle here", "some text here"]), model).orderBy("doc_id").collect()
    assert [[(p.first_word, p.end_word) for p in r.toxic_passages] for r in found] == [[(1, 2)], []]
