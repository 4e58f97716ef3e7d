"""Each operator against a plain version of what it promises, on small odd tables."""

from __future__ import annotations

import random
import re
import time
import unicodedata
from collections import Counter

import numpy as np
import pytest

from termsim.llm.components import connected_components
from termsim.llm.decontamination import contamination
from termsim.llm.language_id import fit_languages, identify_languages
from termsim.llm.mixing import mix_sources, mixed_blocks, permuted, target_words
from termsim.llm.near_duplicates import dart_signatures, near_duplicates
from termsim.llm.private_data import distinct_surrogates, replace_private_data
from termsim.llm.repeated_passages import remove_repeats
from termsim.llm.sharding import first_map, rebalanced, shard_records
from termsim.llm.texts import salted
from termsim.llm.token_counts import symbols_left
from termsim.llm.url_rules import judge_urls
from termsim.llm.vector_links import block_links, link_vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(1, i) for i in range(50, 70)] + [(5, 5)]
    found = by_id(connected_components(spark.createDataFrame(links, "a long, b long")))
    assert {r.component for n, r in found.items() if n <= 40 and n >= 10} == {10}
    assert {r.component for n, r in found.items() if n >= 50 or n == 1} == {1}
    assert 5 not in found


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    units = np.arange(1000, dtype=np.uint64)
    row = np.repeat([0, 1], [800, 800])
    signature = dart_signatures(salted(np.concatenate([units[:800], units[200:]]), 3), row, 2, 2000)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.05


def test_near_duplicates(odd_docs, no_docs):
    found = by_id(near_duplicates(odd_docs))
    assert len(found) == 14
    assert [found[i].class_id for i in (0, 1, 2, 7, 8)] == [0, 0, 0, 7, 7]
    assert all(found[i].kept for i in (0, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13))
    assert near_duplicates(no_docs).count() == 0


def test_copies_meet_through_an_original_in_the_middle(spark):
    # Made-up texts: each copy is near the original, but copies are mostly not near each other.
    original = [f"w{i}" for i in range(200)]
    draw, rows = random.Random(7), []
    for i in range(301):
        text = list(original)
        for place in draw.sample(range(5, 195, 6), 4) if i != 150 else []:
            text[place] = f"new{i}x{place}"
        rows.append((i, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}


def test_contamination_matches_a_scan(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    items = [(1, " ".join(texts[0].split()[20:45])), (2, "ONE"), (3, None), (4, "..."), (None, texts[3]), (5, "a b c")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {
        (str(i), tuple(words(t)[k : k + 10])) for i, t in items if i and words(t) for k in range(max(1, len(words(t)) - 9))
    }
    for per_pass in (32 << 20, 500):
        found = by_id(contamination(odd_docs, benchmark, bytes_per_pass=per_pass))
        for i, text in texts.items():
            own, hit, seen = words(text), set(), set()
            for item, window in windows:
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k : k + len(window)]) == window:
                        seen.add(item)
                        hit.update(range(k, k + len(window)))
            assert tuple(found[i])[1:] == (len(own), len(hit), sorted(seen), bool(hit)), i
    assert contamination(no_docs, benchmark).count() == 0
    assert not any(r.contaminated for r in contamination(odd_docs, benchmark.limit(0)).collect())


def test_repeats_match_a_scan(odd_docs, no_docs):
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for i, row in by_id(remove_repeats(odd_docs)).items():
        gone = np.zeros(len(texts[i]) + 1, bool)
        for k in range(len(texts[i]) - 199):
            if seen[texts[i][k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(np.frombuffer(texts[i], np.uint8)[~gone[:-1]])
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert tuple(row)[1:] == (len(texts[i]), int(gone.sum()), spans, kept), i
    assert remove_repeats(no_docs).count() == 0


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    points = np.vstack([c + draw.normal(scale=s, size=(30, 16)) for c, s in zip(centres, (0, 0.1, 0.2, 0.3, 0.5, 1))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, [1.0]), (905, [])]
    found = by_id(link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tree_vectors=20))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(points))
    for _ in points:
        label = np.minimum(label, np.where(linked, label, 999).min(axis=1))
    for i in range(len(points)):
        assert tuple(found[i]) == (i, linked[i].sum(), label[i], label[i] == i)
    assert all(tuple(found[i])[1:] == (0, i, True) for i in range(900, 906))


def test_scattered_vectors_are_linked_at_the_speed_of_a_product(spark):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(12000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = points[:40] + draw.normal(scale=0.02, size=(40, 64))
    begun = time.process_time()
    found = [np.stack(pair) for pair in block_links(points, near, 0.95)]
    list(block_links(points, points, 0.95))
    assert time.process_time() - begun < 30
    assert {tuple(p) for f in found for p in f.T} == {(i, i) for i in range(40)}


def test_single_precision_vectors_link_as_stored(spark):
    rows = [(1, [1.0, 0.1]), (2, [2.0, 0.2]), (3, [0.0, 1.0]), (4, [1.0, 0.3])]
    found = by_id(link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")))
    assert [tuple(found[i]) for i in range(1, 5)] == [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 2, 1, False)]


def test_languages(spark, odd_docs, no_docs):
    made_up = {"aa": "labo rati mono", "bb": "zwerk plitz schrum", "cc": "ngo uku wele"}
    rows = [(i, f"{t} {t[i % 7:]} {t[: i % 9]}", lang) for i in range(40) for lang, t in made_up.items()]
    learned = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tested = spark.createDataFrame([(k, t.upper()) for k, t in enumerate(made_up.values())], "doc_id long, text string")
    assert [r.lang_pred for r in sorted(identify_languages(tested, learned).collect())] == ["aa", "bb", "cc"]
    found = by_id(identify_languages(odd_docs, learned))
    assert [found[i].lang_pred for i in (4, 5, 6)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert fit_languages(no_docs) is None
    assert {r.lang_pred for r in identify_languages(odd_docs, None).collect()} == {"und"}


def test_shards_are_even_and_maps_move_little(odd_docs, no_docs):
    loads = {i: 10 + i % 13 for i in range(4000)}
    placed = first_map(loads, 8)
    totals = lambda m: [sum(loads.get(s, 0) for s, shard in enumerate(m) if shard == k) for k in range(max(m) + 1)]
    assert max(totals(placed)) - min(totals(placed)) <= 22
    grown = rebalanced(placed, loads, 9)
    assert max(totals(grown)) <= 1.02 * sum(loads.values()) / 9
    assert all(new in (old, 8) for old, new in zip(placed, grown, strict=True))
    rows = shard_records(odd_docs.union(odd_docs)).collect()
    assert len(rows) == 28
    for shard in {r.shard for r in rows}:
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert shard_records(no_docs).count() == 0


def test_mix_reaches_targets(odd_docs, no_docs):
    assert target_words([10, 100, 0], [3, 1, 1]) == [30.0, 80.0, 0.0]
    assert sorted(permuted(np.arange(37), np.full(37, 37), np.full(37, 5))) == list(range(37))
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == 14
    for size in {r.source_size for r in rows}:
        own = [r for r in rows if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 64
    assert all(r.taken <= 3 * r.size for r in rows)
    assert mix_sources(no_docs).count() == 0
    read = Counter()
    for r in mixed_blocks(odd_docs).collect():
        read[r.doc_id] += r.words
    assert all(read[r.doc_id] == r.taken for r in rows)


def test_url_rules(spark):
    urls = ["https://WWW.A.net/en/x?y", "http://example.net/en/1", "b.net/x", None, "x://example.com/de", "h://a.org/fr/#z", "h://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "block")],
        "host string, path string, verdict string",
    )
    found = by_id(judge_urls(pages, rules))
    assert tuple(found[0])[1:] == ("www.a.net", "/en/x", "net/", "block")
    assert [found[i].rule for i in range(1, 7)] == ["example.net/en/", None, None, None, "org/fr/", None]
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_private_data_is_replaced_alike_everywhere(spark, odd_docs):
    # Invented people, numbers and addresses.
    texts = ["Mail ann.lee@mail.example.com or call (030) 555-1234.", "ANN.LEE@MAIL.EXAMPLE.COM, Mrs Ann Lee, 10.1.2.3", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(replace_private_data(docs, "key"))
    mail = re.search(r"\S+@\S+\w", found[0].text)[0]
    assert mail.upper() in found[1].text and "ann" not in mail
    assert re.fullmatch(r"Mail \S+ or call \(\d{3}\) \d{3}-\d{4}\.", found[0].text)
    assert "Ann Lee" not in found[1].text and "10.1.2.3" not in found[1].text and found[2].text is None
    other = by_id(replace_private_data(docs, "another key"))
    assert other[0].text != found[0].text
    same = by_id(replace_private_data(odd_docs, "key"))
    assert all(same[r.doc_id].text == r.text for r in odd_docs.collect())


def test_addresses_of_every_script_are_replaced(spark):
    # Invented addresses.
    mails = ["用户@例子.中国", "محمد@example.com", "דוד@דוגמה.ישראל", "राम@उदाहरण.भारत", "철수@보기.한국", "őrző@példa.hu"]
    docs = spark.createDataFrame([(i, f"to {m} now") for i, m in enumerate(mails)], "doc_id long, text string")
    for i, row in by_id(replace_private_data(docs, "key")).items():
        new = re.fullmatch(r"to (\S+@\S+) now", row.text)[1]
        name = mails[i].split("@")[0]
        assert new.split("@")[0] != name and len(new) == len(mails[i]) and row.n_private == 1
        assert {unicodedata.name(c).split()[0] for c in new.split("@")[0]} == {unicodedata.name(c).split()[0] for c in name}


def test_account_numbers_of_all_countries_are_replaced(spark):
    # Sample numbers from format descriptions, not of real accounts.
    numbers = [
        "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819",
        "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947", "NL91ABNA0417164300", "MT84MALT011000012345MTLCAST001S",
    ]
    docs = spark.createDataFrame([(i, f"Pay {n} NOW 12") for i, n in enumerate(numbers)], "doc_id long, text string")
    for i, row in by_id(replace_private_data(docs, "key")).items():
        form = re.sub("[A-Z]", "[A-Z]", re.sub(r"\d", "#", numbers[i])).replace("#", r"\d")
        assert re.fullmatch(f"Pay {form} NOW 12", row.text) and row.n_private == 1
        assert numbers[i][-6:] not in row.text


def test_spellings_of_one_entity_share_a_surrogate(spark):
    # Invented people and a sample account number.
    text = "Mrs Ann Lee; Mrs. Ann Lee; Mrs Lee; GB29 NWBK 6016 1331 9268 19; GB29NWBK60161331926819"
    row = replace_private_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    full, dotted, short, spaced, plain = row.text.split("; ")
    assert dotted == full.replace("Mrs", "Mrs.") and short.split() == ["Mrs", full.split()[2]]
    assert "Lee" not in row.text and spaced.replace(" ", "") == plain != "GB29NWBK60161331926819"


def test_secrets_of_any_length_and_form_are_replaced(spark):
    # Made-up keys in the forms that services use.
    secrets = ["0f" * 800, "AKIA" + "Q7" * 8, "ghp_" + "aB3" * 12, "sk_live_" + "x9Y" * 8]
    docs = spark.createDataFrame([(i, f"key {s}.") for i, s in enumerate(secrets)], "doc_id long, text string")
    for i, row in by_id(replace_private_data(docs, "key")).items():
        assert len(row.text) == len(secrets[i]) + 5 and row.n_private == 1 and secrets[i] not in row.text


def test_surrogates_grow_when_a_form_is_used_up(spark):
    # Invented names: more of them than there are first names and two-letter surnames to put in their place.
    names = [f"mr {a}{b}{c} li" for a in "abcdefghijkl" for b in "aeioubcdfg" for c in "abcdefghijklm"]
    entities = spark.createDataFrame([("name", n) for n in names], "kind string, entity string")
    new = {r.new for r in distinct_surrogates(entities, "key").collect()}
    assert len(new) == len(names) and not new & set(names)


@pytest.mark.parametrize(("word", "left"), [("abab", 1), ("aab", 2), ("b", 1), ("", 0), ("ab" * 5000, 2500)])
def test_merging_counts_symbols(word, left):
    ranks = {("a", "b"): 0, ("ab", "ab"): 1}
    assert symbols_left(list(word), ranks) == left
