"""Corpus operators against brute force and worked-out answers. All texts, credentials included, are made up."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import chat, repeats, simhash
from spendlens.llm.components import connected_components
from spendlens.llm.decontamination import drop_contaminated, find_contamination
from spendlens.llm.licenses import TEMPLATES, find_licenses
from spendlens.llm.mixing import mix_sources, repeat_to_mix
from spendlens.llm.pages import extract_main_text, text_blocks
from spendlens.llm.quality import judge_quality, keep_quality
from spendlens.llm.secret_scan import find_all, scan
from spendlens.llm.sharding import assign_shards
from spendlens.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "tu") for b in ("n", "r", "s", "") for c in ("a", "eth", "o", "ing", "ul")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == sorted([(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 130)])


def test_fingerprint_by_its_definition():
    text = "One two  Three\tfour five one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % (1 << 64) == bits
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("A b") % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)


def test_near_duplicate_links_equal_brute_force(spark, monkeypatch):
    pick = random.Random(3)
    values = [pick.getrandbits(64) for _ in range(150)]
    values += [v ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for v in values[:80]]
    values = sorted({v - (1 << 63) for v in values})
    unsigned = np.array(values, np.int64).view(np.uint64)
    want = {(i, j) for i in range(len(values)) for j in range(i) if int(unsigned[i] ^ unsigned[j]).bit_count() <= 2}
    links = spark.createDataFrame([(values[i], values[j]) for i, j in want], "a long, b long")
    expected = sorted(map(tuple, connected_components(links, "a", "b").collect()))
    for crowd in (16_384, 60):  # 60: groups are cut again further down the trie
        monkeypatch.setattr(simhash, "TASK_FINGERPRINTS", crowd)
        found = simhash.trie_links(spark.createDataFrame([(v,) for v in values], "fp long"), 2)
        assert sorted(map(tuple, connected_components(found, "a", "b").collect())) == expected


def test_one_document_of_each_group_stays(docs):
    table = docs((5, prose(1, 90)), (2, prose(1, 90)), (2, prose(1, 90)), (9, prose(2, 90)), (11, None), (12, ""))
    assert sorted(r["doc_id"] for r in drop_near_duplicates(table).collect()) == [2, 9, 11]
    assert near_duplicate_groups(docs().limit(0)).count() == 0 == drop_near_duplicates(docs().limit(0)).count()


def test_near_duplicates_with_shared_or_missing_ids(docs):
    a, b, c, d = (prose(i, 90) for i in (1, 2, 3, 4))
    table = docs((3, a), (5, a), (5, b), (None, c), (None, c), (None, a), (None, d), (None, b))
    kept = drop_near_duplicates(table.withColumnRenamed("lang", "_kept")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(3, a), (5, b), (None, c), (None, d)])


def _cut_by_brute_force(texts: list[bytes], length: int) -> list[tuple]:
    seen = Counter(t[s : s + length] for t in texts for s in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = {i for s in range(len(t) - length + 1) if seen[t[s : s + length]] > 1 for i in range(s, s + length)}
        result.append((len(t), len(gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    return result


def test_repeated_passages_equal_brute_force(docs, monkeypatch):
    passage = prose(7, 60)
    texts = [prose(i, 40 + i) + passage[i : 300 - 3 * i] + prose(50 + i, 30) for i in range(20)]
    texts += [texts[3], "é" * 250, "a" * 900, None, "", "short", passage + prose(9, 5) + passage]
    ids = [None if i % 5 == 0 else i // 2 for i in range(len(texts))]  # missing and shared ids
    want = Counter(_cut_by_brute_force([(t or "").encode() for t in texts], 120))
    for crowd in (32_768, 3):  # 3: crowded groups are halved until they are calm
        monkeypatch.setattr(repeats, "CROWD", crowd)
        found = repeats.remove_repeats(docs(*zip(ids, texts, strict=True)), length=120).collect()
        assert Counter((r["n_bytes"], sum(x["end"] - x["start"] for x in r["removed"]), bytes(r["kept"])) for r in found) == want


def test_shards_fit_their_limit(docs):
    table = docs(*[(i, "x" * (i % 90)) for i in range(600)], (1000, "y" * 5000), (1001, None))
    rows = assign_shards(table.withColumnRenamed("lang", "shard"), 1500).collect()
    size = Counter()
    for r in rows:
        size[r["_shard"]] += r["shard_doc_bytes"]
    assert len(rows) == 602 and sorted(size.values())[-1] == 5000 and sorted(size.values())[-2] <= 1500
    copies = assign_shards(docs(*[(1, "z" * 100)] * 100), 1500).collect()  # one hash
    assert len(copies) == 100 and len({r["shard"] for r in copies}) > 5
    table = docs(*[(1, "z" * 40)] * 200, *[(2, "w" * 70)] * 9, *[(3, "v" * 120)] * 3, *[(i, "u" * 30) for i in range(4, 90)])
    pages = assign_shards(table.withColumnRenamed("lang", "_part"), 100).collect()
    size = Counter()
    for r in pages:
        size[r["shard"]] += r["shard_doc_bytes"]
    assert len(pages) == 298 and sorted(n for n in size.values() if n > 100) == [120] * 3
    assert assign_shards(docs().limit(0), 100).count() == 0
    assert len(assign_shards(docs(*[(None, None)] * 3, (None, "a")), 100).collect()) == 4


def test_mix_meets_its_targets(docs):
    rows = [(i, prose(i, 20 + i % 30), "en", s) for i, s in enumerate(["a"] * 300 + ["b"] * 300 + ["c"] * 300 + [None] * 20)]
    found = mix_sources(docs(*rows)).collect()
    again = mix_sources(docs(*rows)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r["repeats"] <= 2
        taken[r["source"]] += r["size"] * r["repeats"]
        target[r["source"]] = r["target"]
    sizes = {r["source"]: r["source_size"] for r in found}
    assert target["a"] == 2 * sizes["a"] and target[None] == 2 * sizes[None]
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6 and abs(target["b"] / target["c"] - 2) < 1e-9
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert repeat_to_mix(docs(*rows)).count() == sum(r["repeats"] for r in found)
    assert repeat_to_mix(docs().limit(0)).count() == 0


def test_quality_counts_and_verdicts(docs):
    repeated = "one two three one two three four"
    good = [(i, prose(i, 120)) for i in range(60)]
    bad = [(100, " ".join(w + "%%%" for w in prose(1, 120).split())), (101, " ".join(["same words again"] * 40)), (102, None), (103, repeated + "\na\n\na\na #")]
    rows = {r["id"]: r for r in judge_quality(docs(*good, *bad)).collect()}
    assert all(rows[i]["kept"] for i, _ in good) and not any(rows[i]["kept"] for i, _ in bad)
    assert tuple(rows[103])[1:6] == (11, 30, 1, 1, 6) and tuple(rows[102])[1:6] == (0, 0, 0, 0, 0)
    assert keep_quality(docs(*good, *bad)).count() == len(good)
    assert judge_quality(docs().limit(0)).count() == 0 == keep_quality(docs().limit(0)).count()
    clashing = docs(*good, good[0]).withColumns({"m": F.lit(1), "kept": F.lit("x"), "_measures": F.lit(2)})
    assert keep_quality(clashing).columns == clashing.columns and judge_quality(clashing).where("kept").count() == len(good) + 1


def test_sources_of_different_habits_judge_the_same_text_differently(docs):
    chorus = lambda i: "\n".join([prose(i, 20), "la la", prose(i + 1, 20), "la la", prose(i + 2, 20), "la la"])
    songs = [(i, chorus(i), "en", "songs") for i in range(1500)]
    essays = [(i, "\n".join(prose(7 * i + k, 12) for k in range(5)), "en", "essays") for i in range(2000, 3500)]
    rows = {r["id"]: r for r in judge_quality(docs(*songs, *essays, (-1, chorus(9000), "en", "songs"), (-2, chorus(9000), "en", "essays"))).collect()}
    assert rows[-1]["kept"] and not rows[-2]["kept"] and not rows[-2]["base_failed"]
    assert sum(rows[i]["kept"] for i, *_ in songs + essays) > 2950


def test_benchmark_items_are_found_in_any_order(docs, spark):
    words = prose(40, 30).split()
    mixed = " ".join(words[15:]) + " between " + " ".join(words[:15]).upper() + "!"
    bench = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "too short")], "item_id long, text string")
    table = docs((1, "before it " + mixed), (2, " ".join(words[:20])), (3, prose(41, 200)), (4, None))
    found = find_contamination(table, bench).collect()
    assert [(r["id"], r["item"], r["coverage"], len(r["tiles"])) for r in found] == [(1, 1, 1.0, 2)]
    assert sorted(r["doc_id"] for r in drop_contaminated(table, bench).collect()) == [2, 3, 4]
    unnamed = docs((None, mixed), (None, prose(41, 200)), (1, mixed), (1, "clean"))
    assert [r["text"] for r in drop_contaminated(unnamed, bench).collect()] == [prose(41, 200), "clean"]
    assert drop_contaminated(table, bench.limit(0)).count() == 4 and find_contamination(table.limit(0), bench).count() == 0
    short = docs((1, "It is TOO short, they said"), (2, "short, too"), (3, "too very short"), (4, "x " * 300_000 + "too short")).withColumn("item", F.lit(1))
    assert sorted((r["id"], r["item"], r["coverage"]) for r in find_contamination(short, bench).collect()) == [(1, 3, 1.0), (4, 3, 1.0)]
    assert drop_contaminated(short, bench).columns == short.columns


def test_license_notices_and_their_places(docs):
    text = "É first. Licensed under the Apache License, Version 2.0. Then: RELEASED under the MIT license!"
    found = find_licenses(docs((1, text), (2, "a license to sing"), (3, None))).collect()
    assert [(r["license"], text[r["start"] : r["end"]]) for r in found] == [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        ("MIT", "RELEASED under the MIT license"),
    ]


def test_short_notices_and_identifier_lines(docs):
    notices = {
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "// SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "SPDX-License-Identifier: Foo-1.0": None,
        "MIT License\n\nCopyright (c) 2020 Somebody": "MIT",
        "Distributed under the MIT license": "MIT",
        "Distributed under the terms of the GNU GPL v3 license": "GPL-3.0",
        "This program is licensed under the Apache License 2.0": "Apache-2.0",
        "The work was distributed under the terms of the treaty": None,
    }
    rows = docs(*enumerate(notices), (0, next(iter(notices)))).withColumn("license", F.lit("x"))
    found = find_licenses(rows).collect()
    assert {r["id"]: r["license"] for r in found} == {i: name for i, name in enumerate(notices.values()) if name}
    assert sum(r["id"] == 0 for r in found) == 2 and find_licenses(docs().limit(0)).count() == 0


def test_similar_licenses_are_told_apart(docs):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    cc = "This work is licensed under a Creative Commons Attribution{} License."
    notices = {
        gnu.format("", 3): "GPL-3.0-or-later",
        gnu.format("", 2): "GPL-2.0-or-later",
        gnu.format("Affero ", 3): "AGPL-3.0-or-later",
        gnu.format("Lesser ", "2.1").replace("program", "library"): "LGPL-2.1-or-later",
        gnu.format("", 3).replace(", or (at your option) any later version", "").replace("either ", ""): "GPL-3.0-only",
        cc.format(" 4.0 International"): "CC-BY-4.0",
        cc.format("-NonCommercial 4.0 International"): "CC-BY-NC-4.0",
        cc.format("-NonCommercial-NoDerivs 3.0 Unported"): "CC-BY-NC-ND-3.0",
        "This work is licensed under the GNU General Public License v3.": "GPL-3.0",
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to Stars.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0": "EPL-2.0",
        "This project is licensed under the terms of the Foo license.": None,
    }
    notices |= {text: name for name, text in TEMPLATES}
    found = {r["id"]: r["license"] for r in find_licenses(docs(*enumerate(notices))).collect()}
    assert {text: found.get(i) for i, text in enumerate(notices)} == notices


def test_secrets_in_nested_encodings():
    secret = 'token = "abcdef0123456789"'
    assert scan(secret) == [(0, 25, "assign")] and scan("password: short") == [] and scan("AKIA" + "B" * 12)[0][2] == "access"
    packed = base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode()
    hidden = f"see {packed} there"
    assert find_all(hidden) == [(4, 4 + len(packed.rstrip("=")) + packed.count("="), "assign")]
    escaped = "go token%3D%2541bcdefgh1 end"
    assert find_all(escaped) == [(3, 24, "assign")]
    assert find_all("") == [] and find_all("%41" * 10 + "\\u0041") == []


def test_every_copy_of_an_encoded_secret_is_found():
    blob = base64.b64encode(b'token = "abcdef0123456789"').decode()  # made up for the test
    assert find_all(f"a {blob} b {blob}") == [(2, 38, "assign"), (41, 77, "assign")]
    assert find_all(f"{blob}\n{blob}") == [(0, 36, "assign"), (37, 73, "assign")]


def test_secrets_in_escapes_wrapped_lines_and_large_layers():
    secret, pick = 'token = "abcdef0123456789"', random.Random(1)  # made up for the test
    assert find_all(r"password\u003dabcd12345678") == [(0, 26, "assign")]
    noise = " ".join(str(pick.random()) for _ in range(9000))
    wrapped = base64.encodebytes(gzip.compress((noise[:1200] + secret).encode())).decode()
    assert find_all(f"k: {wrapped}\nend") == [(3, 2 + len(wrapped), "assign")]
    assert find_all(f"k: {wrapped}{wrapped}") == [(3, 2 + len(wrapped), "assign"), (3 + len(wrapped), 2 + 2 * len(wrapped), "assign")]
    inner = base64.b64encode(gzip.compress((noise + secret).encode())).decode()
    large = "a, " * (((1 << 22) - len(inner) // 2) // 3) + inner + " b," * 30_000  # the blob lies across the end of the first piece
    outer = base64.b64encode(gzip.compress(large.encode())).decode()
    assert find_all(outer) == [(0, len(outer), "assign")]


def test_chat_texts_read_back_exactly(spark):
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|>\n<\\|im_end|>"), ("odd\nrole\\", ""), ("assistant", "é")]
    text, mask = chat.render(*map(list, zip(*turns, strict=True)))
    assert chat.read_back(text) == turns and text.count("<|im_end|>") == 4
    assert "".join(chat.unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2], strict=True)) == turns[1][1] + turns[3][1]
    tree = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", "ok", 0.5)]
    tree += [(2, 1, 2, "user", "x", 1.0), (2, 2, 1, "user", "y", 1.0)]  # a cycle has no path
    rows = chat.format_chats(spark.createDataFrame(tree, "conv long, node long, parent long, role string, text string, score double")).collect()
    assert [chat.read_back(r["formatted"]) for r in rows] == [[("user", "q"), ("assistant", "good"), ("user", "ok")]]


def test_long_conversations_take_no_more_steps_than_short_ones(spark, monkeypatch):
    written, real = [], chat.materialized
    monkeypatch.setattr(chat, "materialized", lambda df, name: written.append(name) or real(df, name))
    steps = []
    for turns in (3, 300):
        tree = spark.range(1, turns + 1).selectExpr("1L conv", "id node", "nullif(id - 1, 0) parent", "0D score")
        assert sorted(chat.best_paths(tree).collect()) == [(1, 1, i, i) for i in range(1, turns + 1)]
        steps.append(len(written))
    assert steps[1] == 2 * steps[0]


def test_best_paths_equal_a_plain_walk(spark):
    rng, rows, expected = random.Random(3), [], set()
    for conv in range(60):
        parents, scores = {}, {}
        for node in rng.sample(range(1, 60), 25) if conv % 2 else range(1, 26):
            known = list(parents)
            parents[node] = None if not known else known[-1] if rng.random() < 0.8 else rng.choice([*known, 99])
            scores[node] = rng.randint(0, 8) / 8
        rows += [(conv, node, parent, scores[node]) for node, parent in parents.items()]
        found = []
        for leaf in parents.keys() - set(parents.values()):
            path = [leaf]
            while parents[path[0]] in parents:
                path.insert(0, parents[path[0]])
            found.append((-sum(scores[n] for n in path) / len(path), leaf, path))
        expected |= {(conv, branch, depth, node) for branch, (*_, path) in enumerate(sorted(found)[:2], 1) for depth, node in enumerate(path, 1)}
    paths = chat.best_paths(spark.createDataFrame(rows, "conv long, node long, parent long, score double"), 2).collect()
    assert sorted(paths) == sorted(expected)


def test_long_conversations_keep_all_turns(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(37)] + [(1, 5, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.digests(chat.format_chats(chat.in_turn_order(messages))).first()
    loss = "".join(f"t{i}" for i in range(1, 37, 2))
    unnamed = messages.selectExpr("cast(null as long) conv_id", "turn", "role", "text")
    assert chat.digests(chat.format_chats(chat.in_turn_order(unnamed))).first()[1:] == found[1:]
    assert found["n_turns"] == 38 and found["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_main_text_of_pages(spark):
    footer = "all rights reserved by the example company of this town"
    pages = [
        (1, "http://a.example/1", "<nav>Menu</nav><article><h1>Title &amp; more</h1><p>One<b> two<br>three<div class='ad'>buy</div></article><footer>x</footer>"),
        (2, "http://a.example/2", f"<div>{footer}</div><p>Only here</p>"),
        (3, "http://a.example/3", f"<div>{footer}</div><script>var t='</p>'</script><p>Other text"),
        (4, None, None),
        (5, "http://a.example/5", f"<div>{footer}</div><p>A text of six words that stands twice"),
        (None, "http://a.example/6", f"<div>{footer}</div><p>A text of six words that stands twice"),
    ]
    copy = "A text of six words that stands twice"
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page"]: r["text"] for r in found} == {1: "Title & more One two three", 2: "Only here", 3: "Other text", 4: "", 5: copy, None: copy}


def test_wrappers_of_a_whole_page_keep_its_article():
    def main_text(html):
        blocks, has_article = text_blocks(html)
        return " ".join(text for article, dropped, text in blocks if not dropped and (article or not has_article))

    body = "<article><p>The text of this page</p><div class='comments'>Nice</div></article>"
    teaser = "<div class='related'><article>Another one</article></div>"
    for wrapper in ("<form id='aspnetForm'>", "<div class='content-sidebar-wrap'>", "<div class='has-sidebar'><form>"):
        assert main_text(f"{wrapper}<nav>Menu</nav>{body}{teaser}") == "The text of this page"
    assert main_text("<form><nav>Menu</nav><div>A body without an article</div></form>") == "A body without an article"
    assert main_text(f"<p>A long text outside of all</p>{teaser}") == "A long text outside of all"
    assert main_text(f"{body}<form>Many more words than the article itself has to offer</form>") == "The text of this page"


def test_an_article_loses_the_menu_that_its_host_repeats_in_it(spark):
    menu = "".join(f"<li>{w}</li>" for w in ("Home", "News", "About us", "Contact", "Log in"))
    shared = prose(70, 30)  # two of six articles quote the same passage
    texts = [f"{prose(71 + i, 25)} {shared if i < 2 else prose(81 + i, 10)}" for i in range(6)]
    pages = [(i, "http://c.example/", f"<article><ul>{menu}</ul><p>{text}</p><h2>Summary</h2></article>") for i, text in enumerate(texts)]
    pages += [(6, "http://c.example/", pages[0][2]), (7, "http://d.example/", pages[0][2])]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    expected = {i: f"{text} Summary" for i, text in enumerate([*texts, texts[0]])}
    assert {r["page"]: r["text"] for r in found} == expected | {7: f"Home News About us Contact Log in {texts[0]} Summary"}


def test_only_long_repeats_and_repeated_blocks_are_cut(spark):
    menu = "".join(f"<li>{w}</li>" for w in ("Home", "News", "About us", "Contact", "Log in"))
    phrase, notice = "at the end of the day", prose(60, 30)
    texts = [f"{prose(61, 20)} {phrase} {prose(62, 20)}", f"{prose(63, 20)} {phrase} {prose(64, 20)}"]
    pages = [(i, "http://b.example/", f"<ul>{menu}</ul><p>{text} {notice}</p>") for i, text in enumerate(texts)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page"]: r["text"] for r in found} == dict(enumerate(texts))
