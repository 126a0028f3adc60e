"""The text operators against brute-force versions and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplens.llm import (
    chat,
    decontamination,
    length_histogram,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    url_filter,
)

DOC = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = [" ".join(f"w{(i * 7 + j * (i + 3)) % 97}" for j in range(40)) for i in range(12)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near-empty and missing texts, missing ids and sources, a repeated row and a long text."""
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(PROSE)]
    rows += [(20, None, None, None, None), (None, "", "en", None, 0), (21, " \n ", "en", "b", 3), (22, PROSE[0], "en", "b", 1)]
    rows += [rows[3], (23, "SHOUT!! ### " * 30, "en", "a", 360), (24, " ".join(f"x{i}" for i in range(30_000)), "en", "c", 1)]
    # A column whose name an operator also uses.
    return spark.createDataFrame(rows, DOC).withColumn("key", F.lit(1)).withColumn("size", F.lit(2)).cache()


@pytest.fixture(scope="module")
def items(spark):
    own = PROSE[2].split()
    rows = [(1, " ".join(own[5:18]).upper()), (2, "W3 w12"), (3, ""), (4, None), (None, " ".join(own[20:31])), (1, " ".join(own[5:18]).upper())]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_quality_counts_match_plain_loops(spark, docs):
    got = quality_rules.quality_verdicts(docs).collect()
    assert len(got) == docs.count()
    by_text = {}
    for r in docs.collect():
        ws = (r.text or "").split()
        starts = [tuple(ws[i : i + 8]) for i in range(len(ws) - 7)]
        seen = {s: starts.count(s) for s in starts} if len(ws) < 1_000 else {}
        hit = {j for i, s in enumerate(starts) if seen.get(s, 1) > 1 for j in range(i, i + 8)}
        by_text[r.doc_id] = (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(hit))
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words) == by_text[r.doc_id]
    kept = {r.doc_id for r in got if r.kept}
    assert set(range(12)) <= kept and not kept & {20, 21, 23, None}


def test_junk_does_not_raise_the_limits_of_its_source(spark):
    # Symbols and stammering are made up for the test.
    def text(i, every=0):
        return " ".join(f"w{i}x{j}" + "#" * (every and j % every == 0) for j in range(40))

    rows = [(i, text(i), "en", "clean") for i in range(80)] + [(100 + i, text(100 + i), "en", "mixed") for i in range(10)]
    rows += [(200 + i, text(200 + i, 2), "en", "mixed") for i in range(15)]
    rows += [(300, " ".join(f"v{j // 5}" for j in range(60)), "en", "clean")]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if r.kept} == {*range(80), *range(100, 110)}


def test_limits_follow_a_source_that_differs_by_nature(spark):
    # Made-up texts: code with a symbol for every second word, prose, and a source that is mostly symbol junk.
    def text(i, every=0, long=""):
        return " ".join(f"w{i:03}x{j}{long}" + "#" * (every > 0 and (i + j) % every == 0) for j in range(60))

    rows = [(i, text(i), "en", "prose") for i in range(200)] + [(1_000 + i, text(i, 2), "en", "code") for i in range(100)]
    rows += [(2_000 + i, text(i, 2 * (i >= 30), "abcde"[: i % 3]), "en", "mixed") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.quality_verdicts(docs).filter("kept").collect()}
    assert kept == {*range(200), *range(1_000, 1_100), *range(2_000, 2_030)}
    limits = {r.source: r for r in quality_rules.group_limits(quality_rules.measured(docs)).collect()}
    assert limits["code"].symbol_rate_max > limits["prose"].symbol_rate_max
    assert limits["mixed"].word_length_max > limits["prose"].word_length_max


def test_context_words_may_lie_far_before_an_identifier():
    text = "Call the desk" + " .-" * 200 + "+1 555 010 9999 or 555 010 8888"
    assert [m[4] for m in personal_data._mentions(text)] == [["the desk", "desk"], ["desk or", "or"]]


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    root = {d: d for d in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                ids = [x for x in (root[a], root[b]) if x is not None]
                root[a] = root[b] = min(ids) if ids else None
    assert {r.doc_id: r.component_id for r in rows} == root
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))


def test_split_index_keys_find_the_same_links(spark):
    near = [0b1011 ^ (1 << a) ^ (1 << b) for a in range(0, 64, 9) for b in range(0, 64, 7)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in near})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = {(a, b) for a, b in combinations(values, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    for limit in (0, 5, 1_000):
        assert {tuple(r) for r in near_duplicates.links(prints, split_above=limit).collect()} == want


@pytest.mark.parametrize("distance", [4, 5])
def test_split_index_keys_at_larger_distances(spark, distance):
    changed = [(), (21, 22, 42, 43), (0, 1, 42, 43), (0, 1, 21, 22), (19, 20, 21, 22, 63)]
    values = sorted(v - (1 << 64) if v >> 63 else v for v in (sum(1 << b for b in bits) for bits in changed))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = {(a, b) for a, b in combinations(values, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    assert {tuple(r) for r in near_duplicates.links(prints, distance, split_above=0).collect()} == want


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    assert {r.root for r in near_duplicates.components(chain).collect()} == {0}


def test_contamination_matches_all_windows(spark, docs, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    windows = {}
    for r in items.collect():
        ws = words(r.text)
        for i in range(max(1, len(ws) - 9) if ws else 0):
            windows.setdefault(tuple(ws[i : i + 10]), set()).add(r.item_id)
    want = {}
    for r in docs.collect():
        ws, hit, ids = words(r.text), set(), set()
        for w, found in windows.items():
            for i in range(len(ws) - len(w) + 1):
                if tuple(ws[i : i + len(w)]) == w:
                    hit |= set(range(i, i + len(w)))
                    ids |= found
        want[r.doc_id] = (len(ws), len(hit), sorted(str(i) for i in ids if i is not None))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(docs, items).collect()}
    assert got == want and want[2][1] > 20
    clean = {r.doc_id for r in decontamination.without_leaks(docs, items).collect()}
    assert clean == {d for d, w in want.items() if not w[1]}


def test_personal_data_by_pattern_and_by_context(spark):
    texts = [f"Please call me at +1 (555) 010-{1000 + i} today" for i in range(6)]
    texts += ["they call me at (555) 010-4242 or so", "lot 5550104242 sold", None, "", "a@b.cd 10.0.0.256 1.2.3.4, 4111 1111 1111 1111"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_spans(df).collect()}
    assert [tuple(s) for s in got[6].spans] == [(personal_data.PHONE, 16, 30)] and not got[6].certain
    assert not got[7].spans and not got[8].spans and not got[9].spans
    assert [tuple(s) for s in got[10].certain] == [(0, 0, 6), (1, 18, 25), (2, 27, 46)]
    counts = [personal_data.count_of(F.col("spans"), kind).alias(name) for kind, name in enumerate(personal_data.KINDS)]
    assert tuple(personal_data.personal_spans(df).where("doc_id = 10").select(*counts).first()) == (1, 1, 1, 0)
    masked = {r.doc_id: r.text for r in personal_data.masked(df).collect()}
    assert masked[0] == "Please call me at <PHONE> today" and masked[8] is None and masked[7] == texts[7]


def test_one_word_labels_introduce_personal_data(spark):
    # Made-up names and numbers.
    names = ["Smith", "Jones", "Brown", "Moore", "Clark", "Lewis"]
    texts = [f"{name}. Tel: +1 (555) 010-{1000 + i}" for i, name in enumerate(names)]
    texts += ["Young. Tel: (555) 010-4242", "Tel: 555 010 4243", "Young. Lot: 5550104244"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.masked(df).collect()}
    assert (masked[6], masked[7], masked[8]) == ("Young. Tel: <PHONE>", "Tel: <PHONE>", texts[8])


def test_long_runs_take_linear_time():
    assert personal_data.certain_spans("a" * 300_000 + "1" * 300_000 + " @") == []


def test_mix_meets_targets(spark, docs):
    rows = mixing.mixed(docs).collect()
    total = sum(r["size"] for r in rows)
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * total) < 4 * mixing.BLOCK
    again = mixing.mixed(docs.repartition(5)).collect()
    assert sorted((r.text_key, r.taken) for r in rows) == sorted((r.text_key, r.taken) for r in again)


def test_mixture_holds_whole_texts(spark):
    rows = [(i, f"a{i}  b\nc " * (50 + i), "en", s, 0) for i in range(6) for s in ("a", "b", "c")]
    texts = {r[1] for r in rows}
    df = spark.createDataFrame(rows, DOC)
    got = mixing.mixture(df).collect()
    partly = mixing.mixed(df).where("taken % size > 0").count()
    assert partly and got and {r.text for r in got} <= texts and max(r.copy for r in got) <= 2


def test_apportionment_gives_seats_to_highest_quotients(spark):
    weights = {0: 50.0, 1: 30.0, 2: 0.0, 3: 7.5, 4: 1.0}
    df = spark.createDataFrame([(1, i, w) for i, w in weights.items()], "g int, i int, w double")
    for seats in (0, 1, 2, 9, 100):
        want = dict.fromkeys(weights, 0)
        for _ in range(seats):
            want[max(weights, key=lambda i: weights[i] / (2 * want[i] + 1))] += 1
        got = mixing.apportioned(df, ["g"], ["i"], F.col("w"), F.lit(seats))
        assert {r.i: r.quota for r in got.collect()} == want


def test_lengths_answer_every_limit(spark, docs):
    lengths = length_histogram.token_lengths(docs)
    values = [r.n_tokens for r in lengths.collect()]
    histogram = length_histogram.length_histogram(lengths).cache()
    for r in histogram.collect():
        assert r.tokens_truncated == sum(min(v, r.n_tokens) for v in values)
        assert r.docs_from == sum(v >= r.n_tokens for v in values)
    assert length_histogram.truncated_total(histogram, 50) == sum(min(v, 50) for v in values)
    assert length_histogram.length_quantile(histogram, 0.5) == sorted(values)[(len(values) - 1) // 2]


TURN = "conv_id long, turn long, role string, text string"


def test_long_runs_of_white_space_are_counted(spark, docs):
    spaces = [" " * 5_000_000, "a" + "\n \t" * 400_000 + "b", "a b", None]
    texts = spark.createDataFrame(list(enumerate(spaces)), "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in length_histogram.token_lengths(texts).collect()}
    assert counts[0] > 10_000 and counts[1] > 10_000 and (counts[2], counts[3]) == (2, 0)


def test_pieces_of_white_space_match_the_whole_text(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], length_histogram.VOCABULARY), "rb") as f:
        encoding = length_histogram._encoding(f.read())
    monkeypatch.setattr(length_histogram, "_LONG_SPACE", re.compile(length_histogram._LONG_SPACE.pattern.replace("10000", "3")))
    rng = random.Random(4)
    for _ in range(3_000):
        text = "".join(rng.choice(["a", "Bc", "7", "!", "'s", " ", "  ", "\n", "\t", "\xa0", "\u3000", "\x1c", "é"]) for _ in range(30))
        assert length_histogram.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))


def test_only_maximal_conversations_are_rendered(spark):
    # The turns are made up for the test.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (2, 0, "user", "hi"), (2, 1, "assistant", "yo"), (2, 2, "user", "<|im_end|>")]
    turns += [(3, 0, "user", "hi"), (4, 0, "user", "bye"), (5, 0, "user", "bye"), (5, 0, "user", "bye"), (None, 0, "user", "x"), (6, None, None, None)]
    got = {r.conv_id: r for r in chat.chat_texts(spark.createDataFrame(turns, TURN)).collect()}
    assert set(got) == {2, 4, 6} and got[2].text.count("<|im_end|>") == 3
    assert got[6].text == "<|im_start|>unknown\n<|im_end|>\n"


@pytest.mark.parametrize("part", [1_000, 3])
def test_conversations_match_all_prefixes(spark, monkeypatch, part):
    # Made-up logs: one of 2,500 turns, one numbered by time, and random ones with their snapshots.
    monkeypatch.setattr(chat, "PART", part)
    rng = random.Random(part)
    logs = {1: [(i, "user", str(i)) for i in range(2_500)], 2: [(1_700_000_000_000 + i * 60_000, "user", str(i)) for i in range(5)]}
    logs |= {i: [(t * i, rng.choice("ab"), rng.choice("xy")) for t in range(rng.randint(1, 9))] for i in range(3, 40)}
    logs |= {100 * i + n: logs[i][:n] for i in range(1, 30) for n in range(1, min(9, len(logs[i]) + 1))}
    rows = [(c, *t) for c, turns in logs.items() for t in turns]
    rng.shuffle(rows)
    prefixes = {tuple(t[:n]) for t in logs.values() for n in range(1, len(t))}
    first = {}
    for c in sorted(logs):
        first.setdefault(tuple(logs[c]), c)
    want = {c: "".join(f"<|im_start|>{r}\n{x}<|im_end|>\n" for _, r, x in t) for t, c in first.items() if t not in prefixes}
    got = chat.chat_texts(spark.createDataFrame(rows, TURN).repartition(4)).collect()
    assert {r.conv_id: r.text for r in got} == want and len(got) == len(want)
    assert {r.conv_id: r.n_turns for r in got} == {c: len(logs[c]) for c in want}


def test_empty_tables_of_texts_and_turns(spark, docs):
    assert chat.chat_texts(spark.createDataFrame([], TURN)).count() == 0
    assert length_histogram.length_histogram(length_histogram.token_lengths(docs.filter("false"))).count() == 0


def test_urls_follow_the_longest_rule_then_the_model(spark):
    urls = [f"https://{'a-b-c-' if bad else 'site'}{i}.com/{'de' if bad else 'fr'}/{'9' * 20 if bad else 'x'}" for i in range(40) for bad in (0, 1)]
    urls += ["http://WWW.example.org/es/1?x", "http://example.org/en/12", "http://notexample.org/es/", "ftp", None, "", "http://a-b-c-1.net/qq/99999999999999999999"]
    got = {r.page_id: r for r in url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    n = 80
    assert [got[n + i].rule for i in range(6)] == ["example.org/es/", "example.org/en/1", "org/", None, None, None]
    assert (got[n].host, got[n].path, got[n].verdict) == ("www.example.org", "/es/1", "block") and got[n + 3].host == ""
    assert got[n + 6].verdict == "block"


def test_licenses_are_named_and_ordinary_lines_are_not(spark, docs):
    lines = ["Some prose here.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0", "I need a license to drive the car"]
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(lines)], "doc_id long, text string"))
    assert {(r.doc_id, r.line, r.family) for r in licenses.license_notices(df).collect()} == {(100, 2, "mit"), (101, 1, "apache-2.0")}


def test_notices_of_other_licenses_are_reported_too(spark, docs):
    # Notices with made-up names.
    lines = ["All rights reserved.", "Licensed under the Zorblax Community License.", "© 2021 Quibble Works", "All of them reserved a table", "The license of the driver"]
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(lines)], "doc_id long, text string"))
    found = {(r.doc_id, r.family) for r in licenses.license_notices(df).collect()}
    assert found == {(100, "all-rights-reserved"), (101, "unknown"), (102, "unknown")}


def test_notices_are_found_across_lines_and_in_long_paragraphs(spark, docs):
    gpl = "This work is licensed under the\nGNU General Public License, version 3"
    texts = [gpl, f"{PROSE[0]}\n{PROSE[1]} {gpl} {PROSE[2]}\nAll rights\nreserved.", "Released under\n\nthe MIT License"]
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = {(r.doc_id, r.line, r.family) for r in licenses.license_notices(df).collect() if r.doc_id != 102}
    assert found == {(100, 1, "gpl"), (101, 2, "gpl"), (101, 4, "all-rights-reserved")}


def test_paragraphs_unlike_any_known_notice_are_classified(spark, docs):
    # Passages of licence texts that are not among the known notices, then ordinary ones that share words with them.
    grant = "Each Contributor hereby grants to You a perpetual, worldwide copyright license under the terms of this License"
    copies = "Everyone is permitted to copy and distribute verbatim copies of this license document"
    plain = ["The committee reserved the right to change the terms of the agreement", "This software keeps copies of public records in the library"]
    texts = [f"{PROSE[0]}\n\n{grant}", f"{PROSE[1]} {copies} {PROSE[2]}", *plain, "", "license " * 3_000]
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = {(r.doc_id, r.line) for r in licenses.license_notices(df).collect() if r.doc_id != 105}
    assert found == {(100, 3), (101, 1)}


def test_standard_license_passages_name_their_family(spark, docs):
    passages = {
        "mit": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING",
        "gpl": "You should have received a copy of the GNU General Public License\nalong with this program.",
        "apache-2.0": "Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an \"AS IS\" BASIS,",
        "bsd": "Redistributions in binary form must reproduce the above copyright notice,\nthis list of conditions and the following disclaimer in the documentation",
    }
    rows = spark.createDataFrame([(100 + i, t) for i, t in enumerate(passages.values())], "doc_id long, text string")
    found = licenses.license_notices(docs.select("doc_id", "text").unionByName(rows)).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == {(100 + i, 1, f) for i, f in enumerate(passages)}


def test_quality_scores_separate_junk(spark, docs):
    junk = [(1_000 + i, "### BUY!! NOW $$$ " * (5 + i), 0) for i in range(30)]
    fine = [(2_000 + i, f"{PROSE[i % 12]} number {i}", 1) for i in range(60)]
    df = spark.createDataFrame(junk + fine, "doc_id long, text string, label int")
    got = {r.doc_id: r.score for r in quality_classifier.scored(df.unionByName(docs.select("doc_id", "text", F.lit(None).cast("int").alias("label"))), df).collect()}
    assert min(got[i] for i, _, _ in fine) > 0.7 > max(got[i] for i, _, _ in junk)
    assert all(0 <= s <= 1 for s in got.values())


def test_empty_tables_give_empty_results(spark, docs, items):
    none = docs.limit(0)
    assert quality_rules.quality_verdicts(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert decontamination.contamination(none, items).count() == mixing.mixed(none).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert personal_data.personal_spans(none).count() == licenses.license_notices(none).count() == 0
    assert quality_classifier.scored(none, none.select("doc_id", F.lit(1).alias("label"))).count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, docs, items, tmp_path):
    """All stages in a row, with an extra column named like one that the last stage adds."""
    import corpus_pipeline

    # Made-up personal data and a passage of an item.
    leak = " ".join(PROSE[2].split()[3:25]) + " " + " ".join(f"y{i}" for i in range(30))
    phone = " ".join(f"z{i}" for i in range(40)) + " mail jo@example.org"
    rows = spark.createDataFrame([(50, leak, "en", "a", 1), (51, phone, "fr", None, 2)], DOC).withColumn("key", F.lit(1)).withColumn("size", F.lit(2))
    folder = str(tmp_path)
    items.write.parquet(f"{folder}/benchmark.parquet")
    for name, table in (("some", docs.unionByName(rows)), ("none", docs.filter("false"))):
        table.withColumn("copy", F.lit("own")).write.parquet(f"{folder}/{name}/documents.parquet")
        items.write.parquet(f"{folder}/{name}/benchmark.parquet")
    got = corpus_pipeline.run(spark, f"{folder}/some")
    texts = {r.doc_id: r.text for r in got.collect()}
    assert set(got.columns) == {*docs.columns, "copy"} and 51 in texts
    assert not {2, 20, 21, 22, 23, 50} & set(texts) and texts[51].endswith("mail <EMAIL>")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0


def test_very_many_texts_without_words_take_nothing(spark):
    rows = [(i, "one two three", "a") for i in range(50)] + [(100 + i, " ", "a") for i in range(3_000)]
    got = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows) and {r.taken for r in got if r.doc_id >= 100} == {0}
    assert abs(sum(r.taken for r in got) - 225) <= mixing.BLOCK
