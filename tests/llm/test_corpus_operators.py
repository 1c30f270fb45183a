"""Operators for training corpora on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexrec.llm import ngram_join
from lexrec.llm.chat import digest_conversations, format_turns, parse, render_turn
from lexrec.llm.components import connected_components
from lexrec.llm.decontaminate import leaked_items
from lexrec.llm.fingerprints import fingerprint, likeness
from lexrec.llm.grams import gram_hashes, stored
from lexrec.llm.html_text import main_text
from lexrec.llm.language import fit, language_of
from lexrec.llm.mixing import document_rates, mix
from lexrec.llm.ngram_join import _differing_bits, _largest_difference, _sketch, near_duplicate_groups
from lexrec.llm.secrets import NoveltyMeter, find_secrets
from lexrec.llm.sharding import assign_shards, shard_places

DOCS = "doc_id long, text string, source string, node string, rate double"


def prose(seed: int, words: int = 200) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(words)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 0.5) for i, t, s in rows], DOCS)


ODD = [(1, None, None), (2, "", "a"), (None, "one two", "b"), (3, "same text here", "a"), (3, "same text here", "a"), (4, "--- ...", "a")]


def brute_force_groups(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if both and 100 * both >= percent * either:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, size, percent):
    texts, draw = {}, random.Random(5)
    for family in range(6):
        words = prose(family)
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy)
    texts |= {100: "", 101: "Two words", 102: "two  WORDS"}
    docs = frame(spark, [(i, t, "s") for i, t in texts.items()])
    found = near_duplicate_groups(docs, size=size, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force_groups(texts, size, percent)


def test_near_copies_of_odd_rows(spark):
    found = near_duplicate_groups(frame(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert near_duplicate_groups(frame(spark, []).limit(0)).count() == 0


def test_sketches_tell_long_texts_apart():
    words = prose(1, 3000)
    sets = [np.unique(gram_hashes(" ".join(w).encode(), 5)) for w in (words, prose(2, 2500), [*words[:2500], *prose(3, 20)])]
    first, other, part = map(_sketch, sets)
    assert _differing_bits(first, other) > _largest_difference(len(sets[0]), len(sets[1]), 80)
    assert 0 < _differing_bits(first, part) <= len(np.setxor1d(sets[0], sets[2]))


def test_long_sketches_in_columns_match_those_in_tasks(spark):
    words = prose(1, 600)
    texts = [words[:n] + prose(n, new) for n in (480, 500, 530, 600) for new in (0, 20, 60, 120)]
    sets = [np.unique(gram_hashes(" ".join(t).encode(), 5)) for t in texts]
    rows = spark.createDataFrame([(i, len(s), _sketch(s).tolist()) for i, s in enumerate(sets)], "i int, n long, sketch array<long>")
    near = rows.alias("l").crossJoin(rows.alias("r")).where(ngram_join._may_link_in_sketch("l", "r", 80)).select("l.i", "r.i").collect()
    pairs = [(a, b) for a in range(len(sets)) for b in range(len(sets))]
    expected = {(a, b) for a, b in pairs if _differing_bits(_sketch(sets[a]), _sketch(sets[b])) <= _largest_difference(len(sets[a]), len(sets[b]), 80)}
    assert {tuple(r) for r in near} == expected and len(sets) < len(expected) < len(pairs)


def test_variants_that_are_too_different_are_not_listed_in_pairs(spark, monkeypatch):
    words, draw, listed = prose(1, 400), random.Random(4), []
    variants = []
    for i in range(40):
        variant = list(words)
        for at in draw.sample(range(4, 396, 5), 7):
            variant[at] = f"changed{i}"
        variants.append((i, " ".join(variant), "s"))
    alike = ngram_join._alike_in_sketch
    monkeypatch.setattr(ngram_join, "_alike_in_sketch", lambda pairs, *rest: listed.append(pairs.count()) or alike(pairs, *rest))
    found = near_duplicate_groups(frame(spark, variants)).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force_groups({i: t for i, t, _ in variants}, 5, 80)
    assert listed[1] < 80  # of 780


def test_a_language_model_is_fitted_in_little_memory(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('made up text ', id) AS text", "if(id % 2 = 0, 'aa', 'bb') AS lang")
    tracemalloc.start()
    try:
        assert fit(docs).languages == ["aa", "bb"]
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_stored_tables_keep_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllBlocks().size()
    assert stored(spark.range(1000).repartition(3, "id"), "numbers").count() == 1000
    assert disk.getAllBlocks().size() <= before + 2  # those of the count


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}


def test_benchmark_items_inside_long_documents(spark):
    item, words = prose(1, 40), prose(2, 5000)
    docs = frame(spark, [(1, " ".join(words[:2500] + item + words[2500:]), "s"), (2, " ".join(words), "s"), (3, None, "s"), (4, "", "s")])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = docs.select("doc_id", leaked_items(F.col("text"), items).alias("leaks")).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {1: [7], 2: [], 3: [], 4: []}
    assert docs.select(leaked_items(F.col("text"), items.limit(0)).alias("l")).where("size(l) > 0").count() == 0


def test_language_of_held_out_and_odd_texts(spark):
    draw = random.Random(4)
    alphabets = {"aa": "abcde", "bb": "vwxyz"}

    def rows(first, n):
        for i in range(first, first + n):
            lang = ("aa", "bb")[i % 2]
            yield i, " ".join("".join(draw.choices(alphabets[lang], k=4)) for _ in range(30)), lang

    schema = "doc_id long, text string, lang string"
    model = fit(spark.createDataFrame(list(rows(0, 200)), schema))
    unseen = spark.createDataFrame([*rows(200, 40), (1, None, "und"), (2, "12 !?", "und"), (3, "", "und")], schema)
    found = unseen.select("lang", language_of(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in found)
    nothing = fit(unseen.limit(0))
    assert {r.p.lang_pred for r in unseen.select(language_of(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_main_text_leaves_furniture_out():
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First\n part.</p></article><footer>Imprint</footer><script>x</script>"
    assert main_text(page) == "A & B First part."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_a_self_closed_svg_ends_at_its_own_tag():
    page = "<article><p>Before <svg class='a/b' />and after.</p><p><svg><text>drawn</text></svg>Second part.</p></article>"
    assert main_text(page) == "Before and after. Second part."


@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "[SYS] ", "[TURN x] </s"])
@pytest.mark.parametrize("role", ["system", "user", "assistant", "tool ]", ""])
def test_turns_come_back(role, text):
    after = render_turn("user", "next")
    assert [t[:2] for t in parse(render_turn(role, text) + after)] == [(role, text), ("user", "next")]


def test_digests_count_null_texts(spark):
    turns = spark.createDataFrame([(1, 0, "user", None), (1, 1, "assistant", "</s>")], "conv_id long, turn int, role string, text string")
    row = digest_conversations(format_turns(turns)).first()
    assert (row.n_turns, row.loss_chars) == (2, 4)
    assert digest_conversations(format_turns(turns.limit(0))).count() == 0


def test_secrets_by_pattern_and_novelty():
    meter = NoveltyMeter()
    # Invented values of the right form.
    assert find_secrets("password = abc123", meter) == [(0, 0, 17)]
    assert find_secrets("the key: q8Zr2LxV0pTn7YbK4mWc9EdH", meter)[0][1] == 3
    assert find_secrets("the key is under the mat", meter) == find_secrets(None, meter) == []


def test_new_shards_only_take(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id").withColumn("text", F.lit("é"))
    places = shard_places(docs).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in places) and {r.size for r in places} == {3}
    for shard in range(8):
        slots = sorted(r.slot for r in places if r.shard == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    heavy = assign_shards(docs, weights=[3.0, 1.0, 0.0]).groupBy("shard").count().collect()
    assert {r.shard for r in heavy} == {0, 1} and 2800 < max(r["count"] for r in heavy) < 3200
    assert shard_places(frame(spark, ODD)).count() == len(ODD)
    assert shard_places(docs.limit(0)).count() == 0


def test_mixture_meets_its_targets(spark):
    docs = frame(spark, [(i, " ".join(prose(i, 20)), "a" if i % 4 else "b") for i in range(400)])
    rates = document_rates(docs, {"a": 1.0, "b": 1.0}).groupBy("domain").agg(F.sum(F.col("rate") * F.col("tokens")).alias("t"))
    totals = [r.t for r in rates.collect()]
    assert sum(totals) == pytest.approx(8000, rel=0.03) and totals[0] == pytest.approx(totals[1], rel=0.05)
    mixed = mix(docs, {"a": 1.0, "b": 1.0}, least_rate=1.0)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 400


def test_a_small_domain_in_a_large_table_meets_its_target(spark):
    # Few of the small domain's rows would be among those drawn from all rows alike.
    source = F.when(F.col("id") % 1_000 == 7, "small").otherwise(F.concat(F.lit("s"), F.col("id") % 3))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("the same few words").alias("text"), source.alias("source"))
    weights = {"small": 0.01, "s0": 0.33, "s1": 0.33, "s2": 0.33}
    rates = document_rates(docs, weights).where("domain = 'small'").collect()
    assert len(rates) == 60 and sum(r.rate for r in rates) == pytest.approx(600, rel=0.05)


def test_targets_out_of_reach_are_an_error(spark):
    docs = frame(spark, [(i, "the same words", None) for i in range(20)])
    labelled = frame(spark, [(1, "the same words", "a"), (2, "the same words", "b")])
    with pytest.raises(ValueError):
        document_rates(docs, {"a": 1.0, "b": 3.0}, labelled)


def test_a_very_small_domain_keeps_its_own_size(spark):
    source = F.when(F.col("id") == 7, "s0").otherwise(F.concat(F.lit("s"), 1 + F.col("id") % 19))
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("the same few words").alias("text"), source.alias("source"))
    sizes = {r[0]: r[1] for r in docs.groupBy("source").count().collect()}
    weights = {s: n**0.9 for s, n in sizes.items()}
    due = 100_000 * weights["s0"] / sum(weights.values())
    assert document_rates(docs, weights).where("domain = 's0'").first().rate == pytest.approx(due, rel=0.02)
    assert mix(docs, weights, least_rate=1.0).count() < 102_000


def test_mixture_of_odd_rows(spark):
    docs = frame(spark, ODD)
    assert mix(docs, {"a": 1.0, "b": 1.0}, least_rate=1.0).distinct().count() == docs.distinct().count()
    assert mix(docs.limit(0), {"a": 1.0}).count() == 0


def test_fingerprints_tell_edits_from_other_texts():
    a, b = " ".join(prose(1)), " ".join(prose(2))
    half = a[: len(a) // 2] + b[len(b) // 2 :]
    assert fingerprint(a) == fingerprint(str(a)) and likeness(fingerprint(a), fingerprint(a)) == 1
    assert likeness(fingerprint(a), fingerprint(half)) > 0.3 > likeness(fingerprint(a), fingerprint(b))
    assert fingerprint(None) == fingerprint("") and likeness(fingerprint(""), fingerprint(a)) == 0
    assert len(fingerprint("x" * 100_000)) < 300


def test_words_can_overrule_a_recorded_domain(spark):
    # Sea and hill texts share half of their words. One hill text is recorded as sea, and some have no record.
    words = {"sea": ["wave", "boat", "harbour", "tide"], "hill": ["slope", "goat", "meadow", "path"]}
    draw = random.Random(9)

    def text(domain):
        return " ".join(draw.choices([*words[domain], "day", "wind", "light", "stone"], k=30))

    rows = [(i, text(d), d) for i, d in enumerate(["sea", "hill", "hill"] * 100)]
    rows += [(900, text("hill"), "sea"), (901, text("sea"), None), (902, text("hill"), None)]
    docs = frame(spark, rows)
    rates = document_rates(docs, {"sea": 1.0, "hill": 1.0})
    found = rates.groupBy("domain").agg(F.count("key").alias("n"), F.sum(F.col("rate") * F.col("tokens")).alias("t")).collect()
    assert {r.domain: r.n for r in found} == {"sea": 101, "hill": 202}
    assert all(r.t == pytest.approx(303 * 15, rel=0.03) for r in found)
