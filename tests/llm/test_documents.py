"""Document operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.decontamination import closest, contaminated
from tillroll.llm.line_dedup import drop_boilerplate_lines
from tillroll.llm.mixing import Mix, source_targets
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.sentence_dedup import drop_repeated_sentences

SCHEMA = "doc_id long, text string, source string, shingles string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _table(spark, texts, source="a"):
    """Documents numbered from 0, with an extra column named like one of the operators' own."""
    return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _sentence(luck, words):
    return " ".join("".join(luck.choices("abcdefghij", k=5)) for _ in range(words))


def _set(text, k):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(21)} | {(100 + i, 100) for i in range(30)}


def test_near_duplicates_equal_brute_force(spark):
    luck = random.Random(3)
    texts = [None, "", " \n", "one", "one", "ONE", "one two", "é"]
    for _ in range(12):
        words = _sentence(luck, 60).split()
        for _ in range(8):
            copy = list(words)
            for place in luck.sample(range(60), luck.choice([0, 1, 2, 4, 8])):
                copy[place] = "new" + str(luck.random())
            texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in near_duplicates(_table(spark, texts), shingle=2).collect()}
    sets = [_set((t or "").replace("ONE", "one"), 2) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(_table(spark, ["x"]).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert sorted(map(str, near_duplicates(rows).select("component_id", "kept").collect())) == [
        "Row(component_id=1, kept=True)",
        "Row(component_id=1, kept=True)",
        "Row(component_id=None, kept=True)",
    ]


def test_a_shared_passage_stays_in_the_first_document_only(spark):
    luck = random.Random(5)
    passage = ". ".join(_sentence(luck, 9) for _ in range(7))
    own = [". ".join(_sentence(luck, 8) for _ in range(4)) for _ in range(3)]
    texts = [own[0], own[1] + " " + passage + " " + own[2], own[2] + " x " + passage, None, "", passage]
    found = {r.doc_id: r for r in drop_repeated_sentences(_table(spark, texts)).collect()}
    assert [found[i].text for i in (0, 1, 3, 4)] == [texts[i] for i in (0, 1, 3, 4)]
    assert found[2].removed_sentences >= 5 and found[2].text.count(passage.split(". ")[3]) == 0
    assert found[5].text == "" or len(found[5].text) < 60
    assert drop_repeated_sentences(_table(spark, texts).where("false")).count() == 0


def _without_repeats(texts, run, min_words):
    """Texts given as lists of sentences, without the sentences of runs that occurred before."""
    long_enough = lambda part: len(part) >= run and len(" ".join(part).split()) >= min_words
    seen, out = set(), []
    for text in texts:
        gone = set()
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                if long_enough(text[i:j]) and not (long_enough(text[i : j - 1]) and long_enough(text[i + 1 : j])):
                    words = "".join(text[i:j]).lower()
                    gone |= set(range(i, j)) if words in seen else set()
                    seen.add(words)
        out.append("".join(s for i, s in enumerate(text) if i not in gone))
    return out


def test_repeated_runs_equal_brute_force(spark):
    luck = random.Random(5)
    known = [_sentence(luck, luck.randint(1, 14)) + luck.choice([". ", "! ", "; ", "\n"]) for _ in range(40)]
    texts = []
    for _ in range(60):
        place = luck.randrange(30)
        own = [_sentence(luck, luck.randint(1, 12)) + ". " for _ in range(luck.randrange(4))]
        texts.append(own + [s.upper() if luck.random() < 0.1 else s for s in known[place : place + luck.randrange(9)]] + own[:2])
    rows = drop_repeated_sentences(_table(spark, ["".join(t) for t in texts])).collect()
    assert [r.text for r in sorted(rows)] == _without_repeats(texts, 2, 15)


@pytest.mark.parametrize("words", [15, 40, 200, 2000])
def test_later_copies_without_marks_go_whole(spark, words):
    luck = random.Random(words)
    copied, own = _sentence(luck, words), _sentence(luck, 200)
    once = drop_repeated_sentences(_table(spark, [copied, own, copied, own + " " + copied, "a " * 20_000, "a " * 20_000]))
    texts = {r.doc_id: r.text for r in once.collect()}
    assert (texts[0], texts[1], texts[2], texts[5]) == (copied, own, "", "")
    assert len(texts[3].split()) < 100  # where two texts meet, the sentences of neither are whole
    assert drop_repeated_sentences(once).columns == once.columns


def test_boilerplate_goes_by_site_and_share(spark):
    footer = ["page %d\nall rights reserved" % i for i in range(12)]
    rows = [(i, t, "big", "x") for i, t in enumerate(footer)] + [(20, "all rights reserved", "small", "x")]
    rows += [(21, None, None, "x"), (22, "\n\n", None, "x")]
    found = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA), ratio=0.5)
    assert found.columns == ["doc_id", "text", "source", "shingles"]
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts == {i: "page %d" % i for i in range(12)} | {20: "all rights reserved", 21: None, 22: "\n\n"}


def test_a_text_copied_to_a_third_of_a_site_is_no_boilerplate(spark):
    copied = "a long story\nin two lines"
    texts = [copied] * 20 + ["page %d\nall rights reserved" % i for i in range(40)]
    found = {r.doc_id: r.text for r in drop_boilerplate_lines(_table(spark, texts)).collect()}
    assert found == {i: copied if i < 20 else "page %d" % (i - 20) for i in range(60)}


@pytest.mark.parametrize("pages", [5, 50, 500])
def test_boilerplate_goes_by_the_same_share_on_sites_of_every_size(spark, pages):
    holding = max(2, pages * 8 // 100)
    texts = ["page %d" % i + "\nall rights reserved" * (i < holding) for i in range(pages)]
    found = {r.doc_id: r.text for r in drop_boilerplate_lines(_table(spark, texts)).collect()}
    assert found == {i: "page %d" % i for i in range(pages)}


def test_myers_distance_equals_the_table_method():
    luck = random.Random(1)
    for _ in range(500):
        item, text = ("".join(luck.choices("abc", k=luck.randint(1, n))) for n in (12, 25))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        assert closest(item, text)[0] == min(row)


def test_edited_benchmark_items_are_found(spark):
    luck = random.Random(2)
    items = [_sentence(luck, 20) for _ in range(4)]
    edited = items[1][:30].upper() + "xy" + items[1][32:].replace(" ", " \n ", 3)
    texts = [_sentence(luck, 200), "before " + items[0] + " after", _sentence(luck, 30) + edited, None, "", items[2][:60]]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = contaminated(_table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert contaminated(_table(spark, texts), bench.where("false")).count() == 0


def _filled(sizes, weights, most):
    """Targets by repeated sharing: whoever is above the limit stops there, and the others share the rest."""
    fixed, total = {}, sum(sizes)
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        share = (total - sum(fixed.values())) / (sum(weights[i] for i in free) or 1)
        above = [i for i in free if share * weights[i] > most * sizes[i]]
        if not above:
            return [fixed.get(i, share * weights[i]) for i in range(len(sizes))]
        fixed |= {i: most * sizes[i] for i in above}


@pytest.mark.parametrize("sizes", [[10, 1000, 500, 3], [5, 5, 5], [7], [1, 1, 1, 10_000, 1, 2]])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    want = _filled(sizes, [1 + i % 3 for i in range(len(sizes))], 3)
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(want)


def test_mix_meets_targets_and_repeats_itself(spark):
    luck = random.Random(4)
    rows = [(i, _sentence(luck, luck.randint(0, 300)), luck.choice("aaaab"), "x") for i in range(300)]
    rows += [(400, None, None, "x"), (401, "only words here", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = Mix(docs, block=16)
    taken = mix.taken().cache()
    assert taken.count() == 302 and taken.where("taken > 3 * size").count() == 0
    for r in taken.groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("target")).collect():
        assert abs(r.n - r.target) <= 32
    assert sorted(taken.collect(), key=str) == sorted(Mix(docs.repartition(7), block=16).taken().collect(), key=str)
    words = mix.blocks().select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == taken.agg(F.sum("taken")).first()[0]
    assert Mix(docs.where("false")).taken().count() == 0


def test_the_blocks_of_a_mix_are_not_broadcast(spark):
    mix = Mix(_table(spark, ["one two three four", "five six"]), block=2)
    for result in (mix.taken(), mix.blocks()):
        plan = result._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join [" in line and ", block#" in line]
        assert joins and all("SortMergeJoin" in join for join in joins)


def test_short_benchmark_items_are_found_in_whole_words(spark):
    texts = ["So: what is the CAPITAL of\nFrance?", "what is the capital of Francesca", "a yes man", "eyes", None, ""]
    items = spark.createDataFrame([(1, "What is the capital of France"), (2, "yes"), (3, " "), (4, None)], "item_id long, text string")
    found = contaminated(_table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 1, 0), (2, 2, 0)}


def test_blank_lines_with_carriage_returns_stay(spark):
    texts = [f"Part {i}.\r\n\r\nShared.\r\nMore {i}.\r\n\x0c \r" for i in range(40)]
    kept = drop_boilerplate_lines(_table(spark, texts)).collect()
    assert {r.text for r in kept} == {t.replace("Shared.\r\n", "") for t in texts}


def test_groups_of_copies_near_the_limit_equal_brute_force(spark):
    luck = random.Random(9)
    base, texts = _sentence(luck, 90).split(), []
    for _ in range(150):
        copy = list(base)
        for place in luck.sample(range(90), luck.choice([0, 1, 1, 2, 3])):
            copy[place] = "new" + str(luck.random())
        texts.append(" ".join(copy))
    rows = {r.doc_id: r.component_id for r in near_duplicates(_table(spark, texts)).collect()}
    sets, group = [_set(t, 5) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [rows[i] for i in range(len(texts))] == group
