"""The corpus operators against brute force, exact round trips and held-out accuracy, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from playmart.llm import (
    decontaminate,
    language_id,
    licenses,
    mixing,
    ngram_join,
    quality_rules,
    repeated_text,
    shards,
    token_store,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n string"


def sentence(rng: random.Random, words: int) -> str:
    """Made-up words of two to eight letters."""
    return " ".join("".join(rng.choices("abcdeghilnorstu", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts with exact and near copies, shared passages, periodic text, nulls and empty ones."""
    rng = random.Random(5)
    base = [sentence(rng, rng.choice([1, 3, 5, 12, 60, 200])) for _ in range(40)]
    passage = sentence(rng, 50)
    near = []
    for text in base[:20]:
        words = text.split(" ")
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            near.append(" ".join(changed))
    shared = [f"{sentence(rng, 9)} {passage} {sentence(rng, 30)}" for _ in range(12)]
    odd = [None, "", " \t\n", "éè " * 40, "ab " * 200, "ab " * 201, "x", "x", "　", "y\x1cz"]
    return base + near + shared + base[:5] * 3 + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "xx", [None, "b", "a"][i % 3], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def test_shards_are_even_and_keep_equal_texts_together(documents, empty, texts):
    rows = shards.shard_documents(documents, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    homes, sizes, slots = {}, [0] * 4, {}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert homes.setdefault(text, r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes) - min(sizes) <= 2 * max(len((t or "").encode()) + 1 for t in texts) * 4
    assert shards.shard_documents(empty, 4).count() == 0


def test_one_very_long_text_leaves_shards_even(spark):
    """Made-up texts, one of which has 9% of all bytes."""
    rng = random.Random(8)
    texts = ["x" * rng.randint(50, 150) + str(i) for i in range(20_000)] + ["y" * 190_000, None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sizes = [r[0] for r in shards.shard_documents(rows, 8).groupBy("shard").agg({"size": "sum"}).select("sum(size)").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)


@pytest.mark.parametrize("count", [1, 2, 5, 400])
def test_cuts_have_the_smallest_capacity(spark, count):
    rng = random.Random(count)
    groups = sorted((rng.randrange(-(1 << 63), 1 << 63), rng.randint(1, 50)) for _ in range(count))
    cuts = shards.cut_keys(spark.createDataFrame(groups, "key long, size long"), [0] * 3)
    loads = [0] * 3
    for key, size in groups:
        loads[sum(key > cut for cut in cuts)] += size

    def fits(capacity: int) -> bool:
        at, used = 0, 1
        for _, size in groups:
            if size > capacity:
                return False
            at, used = (at + size, used) if at + size <= capacity else (size, used + 1)
        return used <= 3

    assert max(loads) == next(c for c in range(sum(s for _, s in groups) + 1) if fits(c))


def test_mix_reaches_targets(documents, empty, texts):
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == len(texts)
    taken, target = {}, {}
    for r in rows:
        size = len(WORD.findall(texts[r["doc_id"]] or ""))
        assert r["size"] == size and r["taken"] == r["copies"] * size and 0 <= r["copies"] <= 3
        source = r["doc_id"] % 3
        taken[source] = taken.get(source, 0) + r["taken"]
        target[source] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 * 220 for s in taken)
    assert sorted(rows) == sorted(mixing.mix_sources(documents.repartition(2)).collect())
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.take_mix(documents).columns == documents.columns


def test_mix_against_plain_prefix_sums(documents, texts):
    offset = random.Random(17).randrange(1 << mixing.UNIT_BITS)
    rows, wanted, got = mixing.mix_sources(documents).collect(), Counter(), Counter()
    for source in range(3):
        sizes = sorted(len(WORD.findall(t or "")) for i, t in enumerate(texts) if i % 3 == source)
        target = next(r["target"] for r in rows if r["doc_id"] % 3 == source)
        each, total = int(target / sum(sizes) * (1 << mixing.UNIT_BITS)), offset
        for size in sizes:
            crossed = (total + each >> mixing.UNIT_BITS) - (total >> mixing.UNIT_BITS)
            wanted[source, size] += crossed
            total += each
    for r in rows:
        got[r["doc_id"] % 3, r["size"]] += r["copies"]
    assert got == wanted


def test_targets_reshare_what_sources_cannot_take():
    aims = mixing.targets({"a": 10, "b": 1000, None: 0}, [5, 2, 1], 3)
    assert aims == {"a": 30, None: 0, "b": 980}


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(1)
    words = {"aa": "kalo mira tunde vesk pralo".split(), "bb": "shwin throck gleam dwarf quist".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k, "s", "") for i in range(60) for k in words]
    table = spark.createDataFrame(rows, DOCUMENTS)
    samples = language_id.train(table.where("doc_id < 40"))
    found = language_id.identify(table.where("doc_id >= 40"), samples)
    wanted = table.where("doc_id >= 40").select("doc_id", "lang")
    assert found.select("doc_id", "best").exceptAll(wanted).count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "½ ² Ⅷ")], "doc_id long, text string")
    assert {r["best"] for r in language_id.identify(odd, samples).collect()} == {"und"}
    assert language_id.train(empty) == {}


def test_few_texts_share_the_whole_dictionary(spark):
    rows = [(i, c * size, "xx", "", "") for i, (c, size) in enumerate([("a", 10), ("b", 900), ("c", 5000)])]
    sample = language_id.train(spark.createDataFrame(rows, DOCUMENTS), sample_chars=2000, dictionary_bytes=2000)["xx"]
    assert sample == b"a" * 10 + b" " + b"b" * 900 + b" " + b"c" * 1087


def test_benchmark_passages_exact_and_edited(spark, documents, texts):
    rng = random.Random(9)
    items = [sentence(rng, 40) for _ in range(5)]
    edited = items[1][:50] + "#" + items[1][51:120] + items[1][121:]
    held = [items[0].upper(), f"before {edited} after", "nothing here", None, items[2][: len(items[2]) // 2]]
    table = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "absent")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.find_passages(table, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1)} and found[0, 0] == 0 and 1 <= found[1, 1] <= 3
    assert decontaminate.find_passages(documents, benchmark).count() == 0
    assert decontaminate.drop_contaminated(documents, benchmark).count() == len(texts)


def test_benchmark_passages_against_brute_force(spark):
    rng = random.Random(12)
    items = ["".join(rng.choices("abcdefgh ", k=rng.randint(8, 90))) for _ in range(30)]
    held = []
    for item in items * 3:
        changed = list(item)
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(changed))
            changed[at : at + 1] = rng.choice(["", "z", changed[at] + "y"])
        held.append("".join(rng.choices("abcdefgh ", k=20)) + " " + "".join(changed) + " the end")

    def fewest(passage: bytes, text: bytes) -> int:
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(passage, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    wanted = {}
    for i, item in enumerate(items):
        passage = decontaminate.fold(item)
        allowed = max(0, min(int(len(passage) * 0.05), len(passage) // 12 - 1))
        for doc, text in enumerate(map(decontaminate.fold, held)):
            if len(passage) < 12:
                if b" " + passage + b" " in b" " + text + b" ":
                    wanted[doc, i] = 0
            elif (edits := fewest(passage, text)) <= allowed:
                wanted[doc, i] = edits
    tables = [spark.createDataFrame(list(enumerate(t)), f"{n} long, text string") for n, t in (("doc_id", held), ("item_id", items))]
    rows = decontaminate.find_passages(*tables).collect()
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in rows} == wanted and set(wanted.values()) > {0, 1}


def test_short_benchmark_passages_and_odd_ids(spark):
    items = ["Who wrote the book?", "Who wrote War & Peace", "2 + 2 = 4", "Paris", "", None]
    texts = {
        "He asked: who wrote the book": {0}, "who wrote war and peace": set(), "So who wrote War, Peace?": {1},
        "as 2+2=4 shows": {2}, "12+2=4": set(), "in Paris.": {3}, "comparison": set(),
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for r in decontaminate.find_passages(table, benchmark).collect():
        found[r["doc_id"]].add(r["item_id"])
    assert list(found.values()) == list(texts.values())
    rows = [(None, "who wrote the book"), (None, "clean"), (1, "clean"), (1, "who wrote the book"), (2, "in Paris"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontaminate.drop_contaminated(table, benchmark).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[2], rows[4], rows[5]], key=str)


def test_repeated_strings_against_brute_force(documents, empty, texts):
    seen, wanted = set(), {}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(part)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        wanted[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    rows = repeated_text.remove_repeats(documents).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == wanted
    assert repeated_text.remove_repeats(empty).count() == 0


def test_one_of_equal_rows_keeps_its_text(spark):
    rng = random.Random(6)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(None, b), (7, a), (7, a), (None, c), (None, c), (3, b), (7, None)]
    left = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [(r["doc_id"], bytes(r["kept"]).decode()) for r in left]
    assert sorted(kept, key=str) == sorted([(3, b), (7, a), (7, ""), (7, ""), (None, ""), (None, c), (None, "")], key=str)


def test_deep_shallow_order():
    rng = random.Random(2)
    data = ["".join(rng.choices("ab", k=4)) * 10 + rng.choice("ab") * 60 for _ in range(200)]
    order = list(repeated_text.deep_shallow([t.encode() for t in data]))
    assert [data[group[0]] for group in order] == sorted(set(data))
    assert sorted(i for group in order for i in group) == list(range(200))


@pytest.mark.parametrize("block", [512, 2])
def test_similarity_join_against_brute_force(documents, empty, texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "MEETING_BYTES", block << 12)
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    parent = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    rows = ngram_join.similar_documents(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), parent[i]) for i, s in enumerate(sets)
    }
    assert ngram_join.similar_documents(empty).count() == 0


def test_only_groups_with_too_many_near_members_are_looked_at_again(spark):
    groups = spark.createDataFrame([(10, [1, 2, 3, 4, 5]), (20, [6, 7])], "group long, members array<long>")
    classes = spark.createDataFrame([(i, 100, [0] * 16) for i in range(1, 8)], "class long, n long, sketch array<long>")
    none = spark.createDataFrame([], "class long, component long")
    found = ngram_join._open_pairs(groups, none, classes, 2).collect()
    assert {row.cut for row in found} == {None, 10}
    assert [row.cut for row in found if (row.a, row.b) == (7, 6)] == [None]


def test_long_texts_are_compared_only_where_a_link_is_possible(spark, monkeypatch):
    rng = random.Random(8)
    passage, base = sentence(rng, 3000), sentence(rng, 1000)
    long = [f"{passage} {sentence(rng, 1000)}" for _ in range(12)] + [base, f"{base} {sentence(rng, 100)}"]
    compared, verified = [], ngram_join._verified

    def count(pairs, *tables):
        compared.append(pairs.count())
        return verified(pairs, *tables)

    monkeypatch.setattr(ngram_join, "_verified", count)
    rows = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: min(i, 12) for i in range(14)}
    assert sum(compared) == 1


def test_texts_to_compare_are_picked_without_sending_all_texts(spark, monkeypatch):
    plans, store = {}, ngram_join.stage

    def watched(rows, name):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return store(rows, name)

    monkeypatch.setattr(ngram_join, "stage", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        words = [f"w{i}" for i in range(60)]
        texts = [" ".join(words), " ".join([*words, "end"]), "another text of quite other words"]
        rows = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (1, 0), (2, 2)]
    assert "BroadcastHashJoin" in plans["compared-texts"] and "SortMergeJoin" not in plans["compared-texts"]


def test_repeated_and_null_ids_are_single_rows(spark):
    rng = random.Random(4)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(1, a), (1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c), (4, ""), (4, "")]
    table = spark.createDataFrame([(i, t, "xx", "s", None) for i, t in rows], DOCUMENTS)
    kept = [(r["doc_id"], r["text"]) for r in ngram_join.keep_one_each(table).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (3, b), (None, c), (4, "")], key=str)
    # One source's target is its size, so each row is taken once.
    taken = [(r["doc_id"], r["text"]) for r in mixing.take_mix(table.where("text <> ''")).collect()]
    assert sorted(taken, key=str) == sorted(rows[:8], key=str)


def test_url_rules_longest_wins(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    wanted = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "http://b.example.net/en/1?q#f": ("b.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(wanted)], "page_id long, url string")
    listed = spark.createDataFrame(rules, "rule string, verdict string")
    rows = url_filter.judge_urls(pages, listed).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(wanted.values())


def test_cascade_is_exact_with_few_bits(spark):
    universe = spark.range(3000).selectExpr("cast(id as string) as key")
    levels = url_filter.build_cascade(universe.where("key % 7 = 0"), universe, bits_per_key=2, hashes=1)
    wrong = universe.where(url_filter.contains(levels, universe["key"]) != (universe["key"] % 7 == 0))
    assert len(levels) > 2 and wrong.count() == 0


def test_quality_measures_against_plain_counts(documents, empty, texts):
    for r in quality_rules.judge(documents).collect():
        text = texts[r["doc_id"]] or ""
        w = WORD.findall(text)
        parts = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        covered = {k + j for k, p in enumerate(parts) if parts.count(p) > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"]) == (len(w), sum(map(len, w)))
        assert (r["n_repeat_words"], r["n_dup_lines"]) == (len(covered), len(lines) - len(set(lines)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    assert quality_rules.judge(empty).count() == 0 and quality_rules.keep_good(documents).columns == documents.columns


def test_quality_verdicts(spark):
    rng = random.Random(3)
    plain = " ".join(rng.choices("house tree walks under bright".split(), k=9)) + " "
    rare = " ".join("".join(rng.choices("bcdfgh", k=5)) for _ in range(60))
    russian = "зима пришла рано и снег лежал на крышах домов у реки до самой весны " + sentence(rng, 50).translate(
        {c: c - 97 + 0x430 for c in range(97, 123)}
    )
    line = "one line that comes again with its words\n"
    held = [
        (f"the {rare}", "en", True), (rare, "en", False), (rare, None, True), (rare[:200], "en", True), (russian, "ru", True),
        (plain, "en", False), (f"the {rare} {'# ' * 9}", "en", False), (f"the {rare} #", "en", True), (line * 9, "en", False),
        (" ".join("x" * 16 + str(i) for i in range(20)), "en", False), (" ".join("abcdefghijklmno"), "en", False),
        (None, "en", False), ("", None, False),
    ]
    table = spark.createDataFrame([(i, t, n) for i, (t, n, _) in enumerate(held)], "doc_id long, text string, lang string")
    verdicts = {r["doc_id"]: r["kept"] for r in quality_rules.judge(table).collect()}
    assert verdicts == {i: kept for i, (_, _, kept) in enumerate(held)}
    assert {r["doc_id"] for r in quality_rules.keep_good(table).collect()} == {i for i, kept in verdicts.items() if kept}


def test_license_notices(spark, empty):
    held = ["Some text.\nReleased under the MIT licence!\n", "released UNDER the mit License", "the public", None, ""]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], r["dice"]) for r in rows] == [(1, "MIT", 1.0)]
    assert licenses.scan_licenses(empty).count() == 0


def test_license_texts_and_notices_inside_lines(spark):
    def text(name: str, first: int = 0, last: int | None = None) -> str:
        return " ".join((licenses.TEXTS / f"{name}.txt").read_text("utf-8").split()[first:last])

    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    header += " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
    header += " option) any later version."
    held = {
        "It came first. Released under the MIT License. And more words follow here.": {"MIT"},
        f"Some words before. {text('MIT', 0, 68)} Some words after.": {"MIT"},
        f"Some words before. {text('BSD-2-Clause')} Some words after.": {"BSD-2-Clause"},
        f"Some words before. {text('BSD-3-Clause')} Some words after.": {"BSD-3-Clause"},
        f"/* The tool.\n * {header[:70]}\n * {header[70:]}\n */ int main": {"GPL-3.0"},
        f"Before. {text('GPL-2.0', 900, 1400)} After.": {"GPL-2.0"},
        text("Apache-2.0"): {"Apache-2.0"},
        "We say: this work is licensed under the GNU Lesser General Public License, version 3. So it is.": {"LGPL-3.0"},
        "The license of the software is a matter of taste, without warranty of any kind.": set(),
    }
    table = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    found = {i: set() for i in range(len(held))}
    for r in licenses.scan_licenses(table).collect():
        found[r["doc_id"]].add(r["license"])
    assert list(found.values()) == list(held.values())


def test_stored_tokens_round_trip(documents, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, wanted = Tokenizer.from_file(path), 0, []
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((doc, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    rows = token_store.read_tokens(token_store.write_tokens(documents, path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == wanted
    assert token_store.read_tokens(token_store.write_tokens(empty, path)).count() == 0


def test_special_tokens_count_only_as_written(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    held = ["Some <|ENDOFTEXT|> Text.", "some<|endoftext|>Text", "<|StartOfText|> It's <|endoftext|>", "The <| end, OF |> text"]
    wanted = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in held]
    ids, lengths = token_store.WordEncoder(path).encode(pa.array(held))
    assert ids.tolist() == sum(wanted, []) and lengths.tolist() == list(map(len, wanted))


def test_pipeline_drops_what_each_stage_is_for(spark, tmp_path):
    """Made-up documents of one source: its target is its size, so the mix takes each once."""
    rng = random.Random(21)
    clean = [f"the {sentence(rng, 80)}" for _ in range(6)]
    passage = sentence(rng, 30)
    copy = clean[0].rsplit(" ", 1)[0] + " changed"
    rows = [*enumerate(clean), (6, copy), (7, clean[1]), (8, f"{clean[2][::-1]} {passage} {clean[3][::-1]}"), (9, "too short"), (10, None)]
    table = spark.createDataFrame([(i, t, "en", "web", None) for i, t in rows], DOCUMENTS)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stored = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in stored] == list(range(6))
    assert [r["start"] for r in stored] == [sum(x["n_tokens"] for x in stored[:i]) for i in range(6)]
