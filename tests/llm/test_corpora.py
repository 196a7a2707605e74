"""Operators that compare or rearrange documents, against brute force on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.chat import escape, format_conversations, read_back, render, unescape
from ledgerline.llm.components import connected
from ledgerline.llm.decontamination import ItemIndex, fewest_edits, find_leaks
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates

TABLE = "doc_id long, text string"


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(pairs, ids) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts: list[str | None] = [None, "", " \n", "One two", "one TWO", "one two three"]
    for _ in range(12):  # a base text, copies with more and more changes, and texts that share half of it
        base = pick.choices(vocabulary, k=pick.randrange(30, 200))
        texts += [" ".join(base)] * 2
        for changes in range(8):
            base = list(base)
            base[pick.randrange(len(base))] = pick.choice(vocabulary)
            texts.append(" ".join(base))
        texts += [" ".join(base[: len(base) // 2] + pick.choices(vocabulary, k=len(base) // 2)) for _ in range(5)]
    order = list(range(len(texts)))
    pick.shuffle(order)
    sets = {i: shingles(texts[n]) for i, n in enumerate(order)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(links, sets)
    docs = spark.createDataFrame([(i, texts[n], 0) for i, n in enumerate(order)], f"{TABLE}, n_shingles int").repartition(3)
    got = near_duplicates(docs).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    """Documents made up for the test."""
    a, b, c = (" ".join(f"{word}{i}" for i in range(60)) for word in "abc")
    rows = [(1, a), (1, b), (5, f"{a} end"), (7, f"{b} end"), (None, c), (None, c), (None, f"{c} end"), (9, f"{c} the end"), (None, "nothing here is like the others"), (None, None)]
    got = Counter((row.doc_id, row.n_shingles, row.component_id, row.kept) for row in near_duplicates(spark.createDataFrame(rows, TABLE)).collect())
    assert got == Counter([(1, 56, 1, True)] * 2 + [(5, 57, 1, False), (7, 57, 1, False), (9, 58, 9, True), (None, 57, 9, False), (None, 2, None, True), (None, 0, None, True)] + [(None, 56, 9, False)] * 2)


def test_a_large_bucket_of_different_texts(spark):
    """Documents made up for the test: all share a third of their words, and only some are near copies."""
    pick = random.Random(13)
    common = [f"shared{i}" for i in range(60)]
    texts = [" ".join(common + [f"t{i}w{k}" for k in range(25)]) for i in range(900)]
    texts += [f"{texts[i]} end" for i in range(0, 900, 9)]
    pick.shuffle(texts)
    sets = {i: shingles(text) for i, text in enumerate(texts)}
    twins = defaultdict(list)
    for i, text in enumerate(texts):
        twins[text.removesuffix(" end")].append(i)
    got = {row.doc_id: row.component_id for row in near_duplicates(spark.createDataFrame(list(enumerate(texts)), TABLE)).collect()}
    assert len(sets[0] & sets[1]) * 100 < 75 * len(sets[0] | sets[1])
    assert got == {i: min(group) for group in twins.values() for i in group}


def test_components_of_chains_and_stars(spark):
    pick = random.Random(6)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(pick.randrange(200, 300), pick.randrange(200, 300)) for _ in range(70)]
    ids = {x for a, b in links if a != b for x in (a, b)}
    got = {row.id: row.root for row in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: root for i, root in components(links, {x for pair in links for x in pair}).items() if i in ids}


def test_edit_distance_matches_the_table(spark):
    pick = random.Random(7)
    for _ in range(300):
        item, words = ([pick.randrange(4) for _ in range(pick.randrange(least, 14))] for least in (1, 0))
        row, best = list(range(len(item) + 1)), len(item)
        for word in words:
            new = [0]
            for i, x in enumerate(item, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (x != word)))
            row, best = new, min(best, new[-1])
        assert fewest_edits(item, words)[0] == best


def test_leaks(spark):
    pick = random.Random(8)
    words = [f"v{i}" for i in range(3000)]
    items = [pick.choices(words, k=pick.randrange(9, 70)) for _ in range(60)]
    docs, exact, edited = [], set(), set()
    for i, item in enumerate(items):
        around = lambda: pick.choices(words, k=pick.randrange(0, 60))
        docs.append(" ".join([*around(), *item, *around()]).upper())
        exact.add((len(docs) - 1, i))
        changed = list(item)
        for _ in range(len(item) // 10):
            changed[pick.randrange(len(item))] = "new"
        docs.append(", ".join([*around(), *changed, *around()]))
        edited.add((len(docs) - 1, i))
        docs.append(" ".join([*around(), *item[: len(item) // 2], *around()]))
    exact.add((-3, -3))
    rows = [*enumerate(docs), (-1, None), (-2, ""), (-3, "short item")]
    benchmark = [*((i, " ".join(item)) for i, item in enumerate(items)), (-1, None), (-2, ""), (-3, "short item")]
    documents = spark.createDataFrame(rows, TABLE)
    found = {(row.doc_id, row.item_id): row.edits for row in find_leaks(documents, spark.createDataFrame(benchmark, "item_id long, text string")).collect()}
    assert all(found.get(pair) == 0 for pair in exact)
    assert len(edited & found.keys()) >= 0.95 * len(edited)
    assert found.keys() <= exact | edited
    assert find_leaks(documents, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("least, most", [(8, 14), (15, 39), (40, 46), (47, 60), (61, 99), (100, 200), (201, 400)])
def test_leaks_with_a_fifth_of_the_words_edited(least, most):
    """Items and edits are made up here. At least 9 of 10 edited items are found, unchanged ones always,
    and never with fewer edits than there are."""
    pick = random.Random(10)
    words = [f"v{i}" for i in range(3000)]
    often = [1 / (i + 3) for i in range(3000)]
    some = lambda size: pick.choices(words, often, k=size)
    items = [some(pick.randrange(least, most + 1)) for _ in range(150)]
    texts = []
    for item in items:
        changed = list(item)
        for place in sorted(pick.sample(range(len(item)), len(item) // 5), reverse=True):
            changed[place : place + 1] = pick.choice([some(1), [], [changed[place], *some(1)]])
        texts.append([*some(pick.randrange(60)), *changed, *some(pick.randrange(60))])
    texts += [[*some(pick.randrange(60)), *item, *some(pick.randrange(60))] for item in items]
    found = {(text, item): edits for text, item, edits, _ in ItemIndex([*enumerate(map(" ".join, items))]).search([*map(" ".join, texts)])}
    assert all(edits >= fewest_edits(items[item], texts[text])[0] for (text, item), edits in found.items())
    assert sum((i, i) in found for i in range(150)) >= 0.9 * 150
    assert all(found.get((150 + i, i)) == 0 for i in range(150))


def test_short_leaks_and_scripts_without_spaces():
    """Items and texts are made up here. Short items are found if nothing in them was changed."""
    items = ["Who wrote it?", "one two three four five six seven", "水は何度で沸騰しますか。", "你好吗？", "...", "ประเทศไทย"]
    texts = ["They asked who wrote it.", "who wrote that", "one two three four five six seven", "one two three four five six eight", "問題：水は何度で沸騰するますか？答え", "他说你好吗", "你好", "ในประเทศไทยมี"]
    found = {(text, item): edits for text, item, edits, _ in ItemIndex([*enumerate(items)]).search(texts)}
    assert found == {(0, 0): 0, (2, 1): 0, (4, 2): 2, (5, 3): 0, (7, 5): 0}


def test_mix_meets_its_weights(spark):
    rows = [(i, "text " * 5, "big" if i % 4 else None if i % 8 else "small", "x") for i in range(16_000)]
    docs = spark.createDataFrame(rows, f"{TABLE}, source string, lots string")
    mixed = mix_sources(docs, {"big": 1, "small": 2, None: 1, "absent": 5})
    assert mixed.columns == docs.columns
    sizes = {row.source: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert sizes["big"] == pytest.approx(4000, rel=0.08) and sizes["small"] == pytest.approx(8000, rel=0.08) and sizes[None] == pytest.approx(4000, rel=0.08)
    repeats = Counter(row.doc_id for row in mixed.where("source = 'small'").collect())
    spread = [repeats[i] for i in range(0, 16_000, 8)]
    mean = sum(spread) / len(spread)
    assert sum((x - mean) ** 2 for x in spread) / len(spread) == pytest.approx(mean, rel=0.15)  # as Poisson has it
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(docs.repartition(5), {"big": 1, "small": 2, None: 1}).collect(), key=str)
    first = [row.doc_id for row in mixed.limit(2000).collect()]
    assert abs(sum(a < b for a, b in zip(first, first[1:])) / len(first) - 0.5) < 0.08
    assert mix_sources(docs.limit(0)).count() == 0


def test_high_rates_are_split(spark):
    docs = spark.createDataFrame([(i, "abcde", "rare" if i < 20 else "rest") for i in range(4000)], f"{TABLE}, source string")
    assert mix_sources(docs, {"rare": 1}).count() == pytest.approx(4000, rel=0.08)


# The turns below are made up for the tests.


def test_escaping_is_reversible():
    pick = random.Random(9)
    for _ in range(2000):
        text = "".join(pick.choices(["<", "/", "s>", "[", "INST]", "\\", " ", "[/INST]", "</s>", "<<SYS>>", "é", "\n"], k=8))
        assert unescape(escape(text)) == text
        messages = [("user", text), ("assistant", text), ("", text), ("tool ] x", ""), ("system", text)]
        formatted, spans = render(messages)
        assert read_back(formatted) == messages
        assert [unescape(formatted[span["start"] : span["end"]]) for span in spans] == [text]


def test_log_is_folded(spark):
    log = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 2, 1, "delta", "user", "lo"),
        (1, 3, 2, "delta", "assistant", "wrong"), (1, 4, 2, "regenerate", "assistant", None), (1, 5, 2, "delta", "assistant", "Hi"), (1, 7, 2, "delta", "assistant", "!"),
        (1, 6, 1, "edit", "user", "Hello?"), (2, 1, 1, "delta", None, None), (None, 1, 1, "delta", "user", "no id"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string").repartition(4)
    got = {row.conv_id: read_back(row.formatted) for row in format_conversations(events).collect()}
    assert got == {1: [("user", "Hello?"), ("assistant", "Hi!")], 2: [("", "")], None: [("user", "no id")]}
    assert format_conversations(events.limit(0)).count() == 0


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    numbers = spark.createDataFrame([(-5, "12 34 56", "en", "src0", 8), (-6, None, None, None, None)], docs.schema)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs.union(numbers), small_dir)
    assert known.columns == docs.columns and known.count() == docs.count()
    single = stages["near duplicates"](spark, known, small_dir)
    clean = stages["benchmarks"](spark, single, small_dir)
    assert 0 < clean.count() < single.count() < known.count()
    assert find_leaks(clean, spark.read.parquet(f"{small_dir}/benchmark.parquet")).count() == 0
    mixed = stages["mix"](spark, clean, small_dir)
    assert mixed.columns == docs.columns and mixed.join(clean, "doc_id", "left_anti").count() == 0
    index = stages["token ids"](spark, mixed, small_dir)
    last = index.orderBy(F.desc("start")).first()
    assert index.count() == mixed.count() and last.start + last.n_tokens == index.agg(F.sum("n_tokens")).first()[0]


def test_stages_do_not_need_unique_ids(spark, small_dir):
    """Documents made up for the test, with null and repeated ids."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    story, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("story", "other"))
    made_up = lambda *rows: spark.createDataFrame([(i, text, "en", "made up", 0) for i, text in rows], docs.schema)
    texts = lambda stage, rows: sorted(row.text for row in dict(corpus_pipeline.STAGES)[stage](spark, rows, small_dir).where("source = 'made up'").collect())
    assert texts("language", docs.union(made_up((None, "12 34"), (None, None), (-1, "56"), (-1, story), (None, other)))) == [other, story]
    assert texts("near duplicates", made_up((None, story), (None, story), (-1, other), (-1, other), (-1, story), (-2, f"{other} end"))) in ([other, story], [f"{other} end", story])
    assert texts("benchmarks", made_up((None, f"so {item}"), (-1, item), (-1, story), (None, other))) == [other, story]


def test_stages_without_labels_and_with_odd_tables(spark, small_dir):
    """Rows made up for the test: no labels, a column with a name that the stages might use, an empty table."""
    schema = "doc_id long, text string, lang string, source string, n_chars int, row_id string"
    rows = [(i, text, None, None, None, f"mine {i}") for i, text in enumerate(["a story of one", "12", None, "eine Geschichte", "a story of one"])]
    docs = spark.createDataFrame(rows, schema)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, small_dir)
    assert sorted(row.row_id for row in known.collect()) == ["mine 0", "mine 3", "mine 4"]
    left = stages["benchmarks"](spark, stages["near duplicates"](spark, known, small_dir), small_dir)
    assert left.columns == docs.columns and left.count() == 2
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, empty, small_dir)
        assert result.count() == 0 and (name == "token ids" or result.columns == docs.columns)
