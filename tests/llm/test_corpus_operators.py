"""The corpus operators on small made-up texts, odd rows included, against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from voltmetrics.llm import byte_bpe, components, language, licenses, lm_scores, mixing, multiset_prints, \
    personal_data, quality, simhash, token_files

# A column named like one that the operators make must do no harm.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row int"


def documents(spark, rows):
    """Rows of ``(doc_id, text, lang, source)``."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x", 1) for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and one-word texts, repeated rows, ties and a very long text (made up for the test)."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=40)) + ".\n" + " ".join(rng.choices(words, k=40)) for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", "en", None), (102, " \t\n", "en", "s0"), (103, "word", "en", "s0"),
             (104, texts[0], "en", "s1"), (104, texts[0], "en", "s1"), (105, " ".join(words) * 40, "en", "s2"),
             (106, "é€😀 \x00 " + "x" * 3000, "en", "s2")]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    k = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)] if k else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(odd):
    rows = odd.select("doc_id", "text").collect()
    prints = [plain_simhash(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4)
    first = {g: min(r.doc_id for r, h in zip(rows, group) if h == g) for g in group}
    want = sorted((r.doc_id, f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))
    assert sorted(map(tuple, simhash.near_duplicates(odd).collect())) == want
    kept = simhash.drop_near_duplicates(odd)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))
    assert kept.columns == odd.columns


def test_different_texts_with_one_id_are_judged_apart(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "b", "c"))
    docs = documents(spark, [(i, t, "en", "s") for i, t in
                             [(1, one), (2, one), (2, two), (3, three), (3, "other words"), (3, three), (None, one)]])
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 5 and set(kept) == {(1, one), (2, two), (3, three), (3, "other words"), (None, one)}


@pytest.mark.parametrize("compared", [256, 2])
def test_no_close_print_is_missed(spark, monkeypatch, compared):
    if compared == 2:  # nearly all leaves are sorted into further trees, where every link is still found
        monkeypatch.setattr(simhash, "COMPARED", compared)
        near_links = simhash.near_links

        def found_here(table, max_distance):
            prints = np.array([r[0] for r in table.collect()], np.int64).view(np.uint64)
            reached = list(simhash._reached(prints, simhash._cuts(64, max_distance)))
            leaves, own, home = (np.concatenate(x) for x in zip(*[
                (leaf, prints if near is None else prints[near], np.full(len(leaf), near is None)) for leaf, near in reached]))
            links = [x.view(np.int64).tolist() for pair in simhash._links(leaves, own, home, max_distance, leaves % 3) for x in pair]
            rows = [link for u, v in zip(links[::2], links[1::2]) for link in zip(u, v)]
            return spark.createDataFrame(rows, near_links(table.limit(0), max_distance).schema)

        monkeypatch.setattr(simhash, "near_links", found_here)
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(300)]
    near = [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for p in base]
    far = [p ^ sum(1 << b for b in rng.sample(range(64), 5)) for p in base[:50]]
    prints = np.array(sorted({*base, *near, *far}), dtype=np.uint64)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    found = {int(np.int64(r.node)): r.root for r in
             components.connected_components(simhash.near_links(table, 4)).collect()}
    signed = prints.view(np.int64).tolist()
    for i, p in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4):
            if i != j:
                assert found[signed[i]] == found[signed[j]]
    apart = {p for i, p in enumerate(signed) if (np.bitwise_count(prints ^ prints[i]) <= 4).sum() == 1}
    assert not apart & found.keys()


def test_a_crowded_leaf_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    table = spark.createDataFrame([(i,) for i in range(64)], "print long")
    found = components.connected_components(simhash.near_links(table, 1)).collect()
    assert {r.node for r in found} == set(range(64)) and {r.root for r in found} == {0}


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "u long, v long")
    assert {tuple(r) for r in components.connected_components(links).collect()} == \
        {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_byte_bpe_equals_tiktoken_and_decodes(odd, spark):
    path = byte_bpe.vocabulary_path()
    codec = byte_bpe.codec(path)
    ranks = {token: i for i, token in enumerate(codec.tokens)}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd.select("text").collect()
    for text in [r.text or "" for r in texts] + ["<|endoftext|><unk>▁ x  y\n\n z", "I'll 12٣"]:
        assert codec.encode(text) == plain.encode_ordinary(text)
    ids = byte_bpe.encode(odd.select("doc_id", "text"), path)
    back = sorted((r.doc_id, bytes(r.content)) for r in byte_bpe.decode(ids, path).collect())
    assert back == sorted((r.doc_id, (r.text or "").encode()) for r in odd.collect())
    digests = {r.doc_id: r for r in byte_bpe.round_trip_digests(odd, path).collect()}
    assert digests[100].n_tokens == 0 and digests[103].decoded_sha256 == hashlib.sha256(b"word").hexdigest()


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    # Two made-up languages with syllables of their own.
    sounds = {"aa": ["the", "ing", "er", "ou", "th"], "bb": ["sch", "ung", "ein", "ver", "keit"]}
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30)), lang, "s"))
    docs = documents(spark, rows + [(900, None, "aa", "s"), (901, "123 !", "bb", "s"), (902, "schungein ver", None, "s")])
    found = {r.doc_id: r for r in language.predict_languages(docs).collect()}
    assert len(found) == 403 and 40 < sum(r.held_out for r in found.values()) < 120
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[901].rejected
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.where("doc_id IN (900, 901)").count() == 0 and kept.count() >= 400


def test_languages_are_learnt_from_whole_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": ["the", "ing", "er", "ou", "th"], "bb": ["sch", "ung", "ein", "ver", "keit"]}
    header = " ".join(f"header{i}" for i in range(150))  # the same opening for all, over 1,000 characters
    rows = [(i, header + " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(60)), lang, "s")
            for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    learnt = language.fit_dictionaries(documents(spark, rows))
    passages = {lang: {text[at:at + language.PASSAGE_CHARS] for _, text, own, _ in rows if own == lang
                       for at in range(0, len(text), language.PASSAGE_CHARS)} for lang in sounds}
    for lang, own in passages.items():  # every different passage once, as there is room for all
        assert sorted(learnt[lang].decode().split("\n")) == sorted(own)
    classifier = language.Classifier(learnt)
    assert all(classifier.classify(text[len(header):])[0] == lang for _, text, lang, _ in rows)


def test_quality_counts_and_guarantee(odd, spark):
    text = b"a b c d e x a b c d e\n# one\n# one\n\n\n"
    assert quality.measure(text) == (15, 19, 2, 3, 1, 10)
    assert quality.measure("é\xa0é".encode()) == (1, 3, 0, 1, 0, 0) and quality.measure(None) == (0,) * 6
    assert quality.binomial_tail(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    # Good texts have no symbols, so the strictest cutoff is safe once there are enough of them.
    good = [(i, " ".join(f"w{i * 50 + j}" for j in range(120)), "en", "s") for i in range(900)]
    bad = [(1000 + i, " ".join(f"w{j}#" for j in range(120)), "en", "s") for i in range(20)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.quality_verdicts(docs, labels).where("kept").collect()}
    assert kept == {i for i, *_ in good}
    few = quality.quality_verdicts(docs, labels.where("doc_id < 50"))  # too few for any guarantee
    assert few.where("kept").count() == 920
    assert quality.quality_verdicts(odd, labels).count() == odd.count()


def test_cutoffs_are_rarely_unsafe():
    # Good documents rejected slightly too often by the second choice: it may pass in one run of twenty at most.
    rng = np.random.default_rng(8)
    chosen = [quality.strictest_safe([0, int(n)], 2000, 0.01, 0.05) for n in rng.binomial(2000, 0.0101, 4000)]
    assert chosen.count(1) <= 0.05 * 4000 and chosen.count(0) == 4000 - chosen.count(1)
    assert quality.strictest_safe([0], 100, 0.01, 0.05) is None


def test_copies_of_a_good_text_are_one_trial(spark):
    text = " ".join(f"w{j}" for j in range(120))
    docs = documents(spark, [(i, text, "en", "s") for i in range(900)] + [(1000, text.replace(" ", "# "), "en", "s")])
    labels = spark.createDataFrame([(i, 1) for i in range(900)], "doc_id long, quality int")
    assert quality.quality_verdicts(docs, labels).where("kept").count() == 901  # one text proves nothing


def test_mix_meets_every_target(spark, odd):
    docs = documents(spark, [(i, "w " * (i % 17 + 1), "en", "big" if i % 3 else f"s{i % 9}") for i in range(900)]
                     + [(1000, None, "en", None), (1001, "one two", "en", None)])
    columns = ["row.doc_id", "row.source", "size", "source_size", "target", "taken"]
    rows = mixing.mix(docs).select(*columns).collect()
    assert len(rows) == 902 and set(rows) == set(mixing.mix(docs.repartition(7)).select(*columns).collect())
    sources = {r.source: r for r in rows}
    for name, r in sources.items():
        own = [x for x in rows if x.source == name]
        assert sum(x["size"] for x in own) == r.source_size
        assert abs(sum(x.taken for x in own) - r.target) <= 0.5
        assert all(x.taken <= 2 * x["size"] for x in own)
    # The targets, reshared step by step.
    names = sorted(sources, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, total = {}, 1.5 * sum(r.source_size for r in sources.values())
    while len(target) < len(names):
        free = [s for s in names if s not in target]
        share = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s: 2.0 * sources[s].source_size for s in free if share * weight[s] > 2 * sources[s].source_size}
        target |= over or {s: share * weight[s] for s in free}
    assert {s: r.target for s, r in sources.items()} == pytest.approx(target)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = dict(mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).collect())
    assert all(abs(words.get(s, 0) - t) <= 0.5 for s, t in target.items())
    assert mixing.mix(odd).count() == odd.count()


@pytest.mark.parametrize("share", [0.999, 1.999])
def test_a_target_just_below_a_whole_epoch_takes_it(spark, monkeypatch, share):
    monkeypatch.setattr(mixing, "TOTAL_SHARE", share)
    docs = documents(spark, [(i, "w " * 10, "en", "s") for i in range(10)])
    assert [r.taken for r in mixing.mix(docs).collect()] == [10 * round(share)] * 10


def test_multiset_prints_add_up(spark, odd):
    texts = spark.createDataFrame([("one\ntwo\nthree", "three\none\ntwo", "one\nthree", "two", "two\ntwo")],
                                  ["a", "b", "c", "d", "e"])
    a, b, c, d, e = (multiset_prints.text_print(F.col(x)) for x in "abcde")
    got = texts.select(a == b, multiset_prints.subtract(a, d) == c, multiset_prints.add(c, d) == a, d == e,
                       multiset_prints.likeness(a, c), multiset_prints.likeness(a, b)).first()
    assert got[:4] == (True, True, True, False) and 0.5 < got[4] < 1 and got[5] == 1
    rows = sorted((r.doc_id, r.text or "") for r in odd.collect())
    want = [(i, len(t), hashlib.sha256((t[:len(t) - len(t) // 2] + rows[(k + 1) % len(rows)][1][:len(t) // 2]).encode())
             .hexdigest()) for k, (i, t) in enumerate(rows)]
    found = multiset_prints.edit_likeness(odd).select("doc_id", "n_chars", "edited_sha256").collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_rows_without_an_id_are_followed_by_themselves(spark):
    docs = documents(spark, [(None, "ab", "en", "s"), (None, "cdef", "en", "s"), (2, "xy", "en", "s"), (1, "uv", "en", "s")])
    found = {r.doc_id or r.n_chars * 100: r.edited_sha256 for r in multiset_prints.edit_likeness(docs).collect()}
    edited = {1: "ux", 2: "xu", 200: "aa", 400: "cdcd"}
    assert found == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in edited.items()}


def test_personal_data_by_pattern_and_context(spark, odd):
    # Made-up identifiers.
    text = "€ a@b.example, x 10.0.0.255 by 4111 1111 1111 1111 or +1 (202) 555-0100, 300.1.1.1 or 4111111111111112 _x@y"
    seeds = [(i, f"text {i} mail me: user{i}@host.example now", "en", "s") for i in range(40)]
    hidden = [(50, "please mail me: user77[at]host today", "en", "s"), (51, text, "en", "s"), (52, None, "en", "s")]
    docs = documents(spark, seeds + hidden)
    found = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    spans = [(k, text.index(v), text.index(v) + len(v)) for k, v in
             [("email", "a@b.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
              ("phone", "+1 (202) 555-0100")]]
    expected = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    assert found[51].base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert tuple(found[51][1:5]) == (1, 1, 1, 1) and found[52].spans == ""
    assert found[50].n_email == 0 and found[50].spans == "email:16:30"  # only its context gives it away
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[50].text == "please mail me: [email] today" and masked[50].n_chars == 29
    assert masked[51].text.startswith("€ [email], x [ip] by [card] or [phone], 300") and masked[52].text is None
    assert personal_data.mask_personal_data(odd).count() == odd.count()


def _plain_base_spans(text):
    """The fixed patterns as they read, without the shortcuts that keep them fast."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, passes in rules
                    for m in re.finditer(pattern, text) if passes(m.group()))


def test_base_spans_follow_the_patterns_in_any_text(spark):
    # Made-up mixtures of what identifiers consist of, and one text of many identifiers.
    rng = random.Random(6)
    pieces = ["a@b.c", "@", ".", "10.0.0.1", "256.1", "4111 1111 1111 1111", "-", " ", "+1 (202) 555-0100", "+", "7", "42", "é", "\n", "x", "€😀"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(3000)]
    texts.append(" ".join(f"u{i}@host.example 10.0.{i % 300}.7" for i in range(3000)))
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", personal_data.as_text(personal_data.base_spans(F.col("text")))).collect()
    assert {i: spans for i, spans in found} == {i: _plain_base_spans(text) for i, text in enumerate(texts)}
    masked = personal_data.mask_personal_data(documents(spark, [(1, texts[-1], "en", "s")])).first().text
    assert masked == re.sub(r"10\.0\.(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])\.7", "[ip]", re.sub(r"\S+@\S+", "[email]", texts[-1]))


def test_identifiers_in_contact_lists_are_found_whole(spark):
    # Made-up contacts.
    seeds = [(i, f"office {i} you may call: +49 30 5550{i:03} today", "en", "s") for i in range(40)]
    docs = documents(spark, seeds + [(50, "you may call: 0171 234 5678 today", "en", "s"),
                                     (51, "you may call: 0171 / 234-5679 10.0.0.1 and 3rd", "en", "s")])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[50] == "you may call: [phone] today" and masked[51] == "you may call: [phone] [ip] and 3rd"
    text = "mail a@b.example c@d.example e@f.example"
    spans = spark.createDataFrame([(text,)], "text string").select(
        F.transform(personal_data.base_spans(F.col("text")), personal_data._context)).first()[0]
    assert spans == [None, "mail a@b.example", "a@b.example c@d.example"]


def test_licenses_are_found_with_small_changes(spark, odd):
    apache = licenses.NOTICES["Apache-2.0"]
    changed = "Permission is hereby granted, free of any charge, to every person obtaining a copy of this software and " \
              "associated documentation files, to deal in the Software without restriction"
    text = f"é one. {apache}. More\n{apache.upper()}! licensed under the moon"
    docs = documents(spark, [(1, text, "en", "s"), (2, changed, "en", "s"), (3, None, "en", "s")])
    rows = sorted(map(tuple, licenses.find_licenses(docs).collect()))
    assert [(i, name, text[a:b].lower()) for i, name, _, a, b in rows[:2]] == [(1, "Apache-2.0", apache.lower())] * 2
    assert [r[:2] for r in rows[2:]] == [(2, "MIT-permission")] and 0.8 < rows[2][2] < 1
    assert licenses.find_licenses(odd).count() == 0


def test_short_notices_may_lack_or_change_a_word():
    scanner = licenses.Scanner(licenses.NOTICES.items())
    for text in ["Released under MIT License", "Released under an MIT License", "released, under the MIT license"]:
        assert [(name, a, b) for name, _, a, b in scanner.scan(f"{text}. {text}")] == \
            [("MIT", 0, len(text)), ("MIT", len(text) + 2, 2 * len(text) + 2)]
    assert scanner.scan("Released under the Moon License") == []


@pytest.mark.parametrize("text, names", [
    ("licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
    ("Licensed under the GNU General Public License version 9", ["GPL"]),
    ("released under the GPLv2 or later", ["GPL-2.0-or-later"]),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", ["GPL-3.0"]),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
     "version 2.1 of the License, or (at your option) any later version", ["LGPL-2.1-or-later"]),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
    ("Licensed under CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
    ("Licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
    ("subject to the terms of the Mozilla Public License, v. 2.0", ["MPL-2.0"]),
    ("Released under the ISC License. Released under the BSD License", ["ISC", "BSD"]),
    ("Licensed under the 3-clause BSD license", ["BSD-3-Clause"]),
    ("released under the sea in version 2", []),
])
def test_each_licence_has_its_own_name(text, names):
    assert [name for name, *_ in licenses.Scanner(licenses.default_templates()).scan(text)] == names


@pytest.mark.parametrize("size", [1, 2, 4, 5, 9, 10, 14, 26, 60, 99, 150, 700])
def test_no_wording_with_enough_words_is_missed(size):
    rng = random.Random(size)
    words = ["".join(rng.choices("bcdfgh", k=5)) for _ in range(size)]
    scanner = licenses.Scanner([("wording", " ".join(words)), ("other", "tick tack toe")])
    may_miss = size - math.ceil(0.8 * size)
    # Evenly spread changes leave the shortest runs of words.
    for lost in [range(2, size, 5)[:may_miss], range(size - 3, 0, -5)[:may_miss], []]:
        damaged = [rng.choice([[], ["other"]]) if at in lost else [word] for at, word in enumerate(words)]
        wanted = " ".join(word for part in damaged for word in part)
        (name, coverage, start, end), = scanner.scan(f"before it, {wanted} after")
        assert (name, coverage) == ("wording", (size - len(lost)) / size)
        assert (start, end) == (11, 11 + len(wanted))


@pytest.mark.parametrize("size", [5, 10, 14, 26, 99, 700])
def test_any_sufficient_match_has_the_fingerprints_asked_for(size):
    rng = random.Random(size)
    template = licenses.Template("wording", " ".join(str(at) for at in range(size)))
    prints = template.fingerprints(Counter())
    for _ in range(200):
        lost = set(rng.sample(range(size), template.may_miss))
        assert sum(lost.isdisjoint(range(at, at + template.shingle)) for at in prints) >= template.least


def test_whole_licence_texts_give_one_match(tmp_path):
    # Two made-up licences that share two thirds of their sentences and name other licences.
    rng = random.Random(8)
    common = [" ".join("".join(rng.choices("aeimnrst", k=4)) for _ in range(12)) for _ in range(60)]
    own = {name: [" ".join("".join(rng.choices("oulkpd", k=4)) for _ in range(12)) for _ in range(30)]
           for name in ("Moon-1", "Moon-2")}
    notice = "This file may also be used under the terms of the GNU General Public License, version 2"
    texts = {name: ".\n".join([*common[:30], *mine[:15], notice, *mine[15:], *common[30:]]) for name, mine in own.items()}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "Moon").write_text(texts["Moon-2"])
    known = licenses.license_texts(str(tmp_path))
    assert sorted(name for name, _ in known) == ["Moon-1.0", "Moon-2.0"]
    scanner = licenses.Scanner([*licenses.default_templates(), *known])
    for name, text in texts.items():
        assert scanner.scan(f"Title\n{text}.") == [(f"{name}.0", 1.0, 6, 6 + len(text))]
    both = f"{texts['Moon-2']} and {texts['Moon-1']}. Released under the MIT License"
    assert [name for name, *_ in scanner.scan(both)] == ["Moon-2.0", "Moon-1.0", "MIT"]
    assert licenses.license_texts(str(tmp_path / "missing")) == []


def test_likeness_scores_prefer_the_target(spark, odd):
    docs = documents(spark, [(i, ("abc cab bca " if i % 4 == 0 else "xyz zzy yxx ") * 20, "en", "s") for i in range(80)]
                     + [(90, None, "en", "s")])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 40, 4)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in lm_scores.quality_likeness(docs, labels).collect()}
    assert scores[90] is None
    assert max(scores[i] for i in range(0, 80, 4)) < 0 < min(scores[i] for i in range(80) if i % 4)
    entry = np.zeros(0x110000, np.uint8)
    entry[ord("a"):ord("z") + 1] = np.arange(1, 27)
    assert np.concatenate(list(lm_scores._trigrams("abca", entry))).tolist() == [1, 29, 786, 1540]
    assert lm_scores.quality_likeness(odd, labels).count() == odd.count()


@pytest.mark.parametrize("sent", [500, 1_000_000])
def test_likeness_counts_every_target_and_every_character(spark, monkeypatch, sent):
    monkeypatch.setattr(lm_scores, "BROADCAST_IDS", sent)
    monkeypatch.setattr(lm_scores, "SENT_TRIGRAMS", sent)
    counted = []
    count = lm_scores._count
    monkeypatch.setattr(lm_scores, "_count", lambda *args: counted.append(args) or count(*args))
    # Short made-up texts over 400 characters; most are targets.
    texts = {i: "".join(chr(0x4E00 + i * k % 401) for k in (1, 2, 7)) + str(i) for i in range(24000)}
    good = {i for i in texts if i % 8}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in good)) for i in texts], "doc_id long, quality int")
    size = len(set("".join(texts.values()))) + 1

    def model(ids):
        grams = Counter(("^^" + texts[i])[k:k + 3] for i in ids for k in range(len(texts[i])))
        sums = [Counter() for _ in range(5)]
        for (a, b, c), n in grams.items():
            for table, key in zip(sums, ("", c, b, b + c, a + b)):
                table[key] += n
        return grams, sums

    (wanted, target), (every, corpus) = model(good), model(texts)
    scale = sum(wanted.values()) / sum(every.values())

    def loss(gram, grams, sums, scale):
        a, b, c = gram
        total, last, middle, pair, first = (t[k] * scale for t, k in zip(sums, ("", c, b, b + c, a + b)))
        chance = (last + 20 / size) / (total + 20)
        chance = (pair + 20 * chance) / (middle + 20)
        return -math.log((grams[gram] * scale + 20 * chance) / (first + 20))

    scores = {r.doc_id: r.score for r in lm_scores.quality_likeness(docs, labels).collect()}
    assert len(counted) == 3
    for i in range(0, 24000, 501):
        grams = [("^^" + texts[i])[k:k + 3] for k in range(len(texts[i]))]
        want = sum(loss(g, wanted, target, 1) - loss(g, every, corpus, scale) for g in grams) / len(grams)
        assert scores[i] == pytest.approx(want, abs=1e-5)


@pytest.mark.parametrize("block", [1, 2, 3, 7, 100])
def test_token_files_are_counted_across_blocks(spark, tmp_path, block):
    sizes = {"a.bin": ([3, 0, 0, 9, 1], 2), "b.bin": ([], 0), "c.bin": ([4], 0), "d.bin": ([], 5)}
    want = []
    for name, (closed, rest) in sizes.items():
        np.array([x for n in closed for x in [7] * n + [1]] + [7] * rest, "<u2").tofile(tmp_path / name)
        start = 0
        for nth, n in enumerate(closed + [rest] * (rest > 0)):
            want.append((name, nth, start, n))
            start += n + 1
    rows = token_files.document_tokens(spark, str(tmp_path), 1, block_tokens=block).collect()
    assert sorted((os.path.basename(r.path), r.document, r.start, r.n_tokens) for r in rows) == sorted(want)


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = byte_bpe.vocabulary_path()
    results = [simhash.near_duplicates(none), simhash.drop_near_duplicates(none), byte_bpe.encode(none, path),
               language.predict_languages(none), language.keep_identified(none), quality.quality_verdicts(none, labels),
               mixing.mix(none), mixing.mixed_documents(none), multiset_prints.edit_likeness(none),
               personal_data.personal_data_report(none), personal_data.mask_personal_data(none),
               licenses.find_licenses(none), lm_scores.quality_likeness(none, labels)]
    assert [df.count() for df in results] == [0] * len(results)
